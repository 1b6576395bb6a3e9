"""Ball-by-ball cricket analytics on Spark: load match files into a warehouse and build reports."""

__version__ = "0.1.0"
