"""Audits, reconciliations and repairs for histories, facts and feeds."""
