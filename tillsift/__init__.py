"""Sales order validation, cleaning, aggregation, statistical tests and models on Apache Spark."""

__version__ = "0.1.0"
