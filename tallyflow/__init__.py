"""Text, film-rating and sensor analytics as Spark batch and streaming jobs."""

__version__ = "0.1.0"
