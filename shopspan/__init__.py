"""Shop survival and closure-risk analytics on Apache Spark."""

__version__ = "0.1.0"
