"""Build, repair and audit archives of market price bars on Apache Spark."""

__version__ = "0.1.0"
