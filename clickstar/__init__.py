"""A clickstream warehouse on Spark: load, validate, monitor, retain and analyse e-commerce events."""

__version__ = "0.1.0"
