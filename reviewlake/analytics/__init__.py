"""Metrics for books, readers, authors and review text, built on the clean reviews and the feature table."""
