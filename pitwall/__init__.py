"""Motor-racing timing on Spark: a validated lap database with write jobs, streams and reports."""

__version__ = "0.1.0"
