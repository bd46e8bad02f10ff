"""Flight-booking ETL, reports and models on Apache Spark."""

__version__ = "0.1.0"
