"""Hospital operations analytics on PySpark: validated loads, a star schema, reports and streaming jobs."""

__version__ = "0.1.0"
