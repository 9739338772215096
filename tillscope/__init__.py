"""Customer value analytics on Apache Spark: batch segmentation, live order tagging and serving."""

__version__ = "0.1.0"
