"""Bronze, silver and gold layers for streams of social posts, built on PySpark."""

__version__ = "0.1.0"
