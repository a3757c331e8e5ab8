"""Fraud and finance analytics on the loaded warehouse."""
