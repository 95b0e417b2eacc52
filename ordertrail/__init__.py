"""Delivery and seller analytics for an online marketplace, built on PySpark."""

__version__ = "0.1.0"
