"""Motor-racing analytics on Spark: ingestion, data quality, features, strategy scoring and models."""

__version__ = "0.1.0"
