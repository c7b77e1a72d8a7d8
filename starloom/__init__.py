"""Load messy operational exports into a star schema and run analytics on it with Spark."""

__version__ = "0.1.0"
