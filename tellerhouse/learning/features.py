"""Transaction features shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p

from tellerhouse.operators.asof import Lookup
from tellerhouse.operators.intervals import build_coverage_timeline
from tellerhouse.storage import materialize


def log_amount() -> Column:
    """Return the log-transformed absolute ``amt``, which is roughly normally distributed."""
    return log1p(F.abs("amt"))


def build_terminal_lookup(terminals: DataFrame) -> Lookup:
    """Build a terminal city and type lookup with at most one match, even if versions overlap."""
    versions_df = terminals.withColumnRenamed("terminal_id", "terminal")
    timeline_df = build_coverage_timeline(
        versions_df, "terminal", "terminal_city", "terminal_type"
    )
    covered_df = timeline_df.filter(col("versions") > 0).drop("versions")
    return Lookup.of(materialize(covered_df, "places"), "terminal")
