"""Data-quality reports: raw table profiles, rows dropped by cleaning and joins, and link reliability."""
