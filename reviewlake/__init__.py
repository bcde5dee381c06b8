"""Book-review curation on Spark: raw exports in, clean and analysis-ready tables out."""

__version__ = "0.1.0"
