"""Warehouse storage and load jobs."""
