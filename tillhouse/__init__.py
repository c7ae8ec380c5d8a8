"""Event warehouse and customer analytics for a web shop, built on Spark."""

__version__ = "0.1.0"
