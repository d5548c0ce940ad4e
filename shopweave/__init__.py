"""Migration, integrity checks and reporting for an online shop's data, on Apache Spark."""

__version__ = "0.1.0"
