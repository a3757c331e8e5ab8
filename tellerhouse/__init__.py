"""Spark jobs for a bank's daily warehouse load and card fraud detection."""

__version__ = "0.1.0"
