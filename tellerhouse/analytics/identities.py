"""Entity resolution: potential duplicate clients and clients linked by shared identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tellerhouse.functions.columns import all_not_null
from tellerhouse.functions.text import is_blank
from tellerhouse.operators.asof import Lookup, as_of_join, has_valid_bounds
from tellerhouse.operators.graph import connected_components, find_nearest_seeds
from tellerhouse.operators.intervals import get_distinct_periods
from tellerhouse.operators.scd2 import get_live_versions
from tellerhouse.operators.skew import join_summary, semi_join, tile_for_pair_join
from tellerhouse.storage import materialize

# Sentinel value entered by staff when a client has no phone number.
PLACEHOLDER_PHONE = "+0 000 000-00-00"


def find_shared_passports(clients: DataFrame) -> DataFrame:
    """Find client pairs that held the same passport concurrently, with the overlap start and end.

    Two periods overlap if and only if one starts during the other, so an as-of join on the start
    times finds all overlaps without generating non-overlapping pairs.
    """
    is_valid = (
        ~col("deleted_flg")
        & all_not_null("client_id")
        & ~is_blank("passport_num")
        & has_valid_bounds()
    )
    periods = clients.filter(is_valid).select(
        "passport_num", "client_id", "effective_from", "effective_to"
    )
    shared_passports = materialize(
        _filter_shared_keys(periods, ["passport_num"]), "contested"
    )
    holding_periods = materialize(
        get_distinct_periods(shared_passports, "passport_num", "client_id"), "spells"
    )
    starts, holders = (
        side.withColumn("tile", struct("passport_num", "tile"))
        for side in tile_for_pair_join(
            holding_periods, holding_periods, ["passport_num"], "client_id"
        )
    )
    starts = starts.toDF("passport_num", "other_id", "other_from", "other_to", "tile")
    holders = holders.drop("passport_num").withColumn("own_to", col("effective_to"))
    return (
        as_of_join(starts, "other_from", Lookup.of(holders, "tile"), how="inner")
        .filter(col("client_id") != col("other_id"))
        .groupBy("passport_num", *_ordered_client_pair())
        .agg(
            F.min("other_from").alias("shared_from"),
            F.max(least("own_to", "other_to")).alias("shared_to"),
        )
    )


def find_duplicate_candidates(clients: DataFrame) -> DataFrame:
    """Find pairs of active clients with the same first name and birth date and similar last names.

    Matching is case-insensitive and allows a Levenshtein distance of at most 1 between last names.
    Such names always share a single-wildcard pattern, so joining on it skips dissimilar pairs.
    """
    blocking_keys = ["date_of_birth", "first_name"]
    is_valid = (
        all_not_null("client_id", "date_of_birth")
        & ~is_blank("first_name")
        & ~is_blank("last_name")
    )
    candidates = (
        get_live_versions(clients)
        .filter(is_valid)
        .withColumns(
            {col_name: lower(col_name) for col_name in ("first_name", "last_name")}
        )
        .select(*blocking_keys, "last_name", "client_id", "passport_num")
    )
    candidates = materialize(
        _filter_shared_keys(candidates, blocking_keys).distinct(), "people"
    )
    names = candidates.select(*blocking_keys, "last_name").distinct()
    substitution_patterns = _generate_wildcard_patterns(names, letters_replaced=1)
    all_patterns = substitution_patterns.union(
        _generate_wildcard_patterns(names, letters_replaced=0)
    )
    similar_names = (
        substitution_patterns.join(
            all_patterns.withColumnRenamed("last_name", "other_name"),
            [*blocking_keys, "pattern"],
        )
        .drop("pattern")
        .distinct()
        .withColumn("distance", levenshtein("last_name", "other_name", 1))
        .filter(col("distance") >= 0)
    )
    other_candidates = candidates.toDF(
        *blocking_keys, "other_name", "other_id", "other_passport"
    )
    join_keys = [*blocking_keys, "last_name"]
    candidates, matches = tile_for_pair_join(
        candidates,
        similar_names.join(other_candidates, [*blocking_keys, "other_name"]),
        join_keys,
        "client_id",
    )
    same_passport = coalesce(col("passport_num") == col("other_passport"), lit(False))
    return (
        candidates.join(matches, [*join_keys, "tile"])
        .filter(col("client_id") != col("other_id"))
        .groupBy(*_ordered_client_pair())
        .agg(
            F.min("distance").alias("distance"),
            F.max(same_passport).alias("same_passport"),
        )
    )


def find_shared_identifiers(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the clients (``node``) of each shared passport, phone or account (``group``).

    Includes all historical versions and tombstones. Ignores blanks and the placeholder phone.
    """
    valid_clients = clients.filter(all_not_null("client_id"))
    client_accounts = accounts.withColumnRenamed("client", "client_id")

    def get_memberships(versions: DataFrame, identifier_col: str) -> DataFrame:
        group = concat(lit(f"{identifier_col}:"), identifier_col).alias("group")
        return versions.filter(~is_blank(identifier_col)).select("client_id", group)

    memberships = (
        get_memberships(valid_clients, "passport_num")
        .union(
            get_memberships(
                valid_clients.filter(col("phone") != PLACEHOLDER_PHONE), "phone"
            )
        )
        .union(
            get_memberships(
                semi_join(client_accounts, valid_clients, "client_id"), "account_num"
            )
        )
    )
    shared = _filter_shared_keys(memberships, ["group"]).distinct()
    return materialize(shared.withColumnRenamed("client_id", "node"), "memberships")


def cluster_identities(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cluster clients transitively by shared identifiers, using the lowest client ID as the label."""
    memberships = find_shared_identifiers(clients, accounts)
    # Linking each member to one hub gives the same components without generating all pairs.
    hubs = memberships.groupBy("group").agg(F.min("node").alias("b"))
    edges = join_summary(memberships, hubs, "group").select(col("node").alias("a"), "b")
    members = materialize(
        connected_components(edges.filter(col("a") != col("b"))), "members"
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    client_clusters = join_summary(members, clusters, "component").withColumnRenamed(
        "node", "client_id"
    )
    return (
        clients.filter(all_not_null("client_id"))
        .select("client_id")
        .distinct()
        .join(client_clusters, "client_id", "left")
        .select(
            "client_id",
            coalesce("smallest", "client_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def compute_blacklist_distance(
    clients: DataFrame, accounts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Find the nearest client who ever held a blacklisted passport, and the hops, where reachable."""
    passport_holders = clients.filter(
        all_not_null("client_id") & ~is_blank("passport_num")
    )
    blacklisted_clients = semi_join(passport_holders, blacklist, "passport_num")
    seeds = blacklisted_clients.select(col("client_id").alias("node"))
    distances = find_nearest_seeds(find_shared_identifiers(clients, accounts), seeds)
    return distances.toDF("client_id", "hops", "nearest_listed")


def _ordered_client_pair() -> list[Column]:
    return [
        least("client_id", "other_id").alias("client_a"),
        greatest("client_id", "other_id").alias("client_b"),
    ]


def _filter_shared_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose ``keys`` are shared by more than one client."""
    is_shared = (F.min("client_id") != F.max("client_id")).alias("several")
    return join_summary(
        df, df.groupBy(*keys).agg(is_shared).filter("several"), keys, "left_semi"
    )


def _generate_wildcard_patterns(names: DataFrame, letters_replaced: int) -> DataFrame:
    """Hash each last name once per position, with a wildcard for ``letters_replaced`` characters."""
    position = explode(sequence(lit(0), length("last_name") - letters_replaced))
    prefix = left("last_name", "position")
    suffix = substr("last_name", col("position") + letters_replaced + 1)
    return names.withColumn("position", position).select(
        *names.columns, xxhash64("position", prefix, suffix).alias("pattern")
    )
