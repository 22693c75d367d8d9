"""Machine learning on streams with PySpark: fit, serve, retrain and learn online."""

__version__ = "0.1.0"
