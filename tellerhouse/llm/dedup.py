"""Exact deduplication, with an index that supports incremental inserts and deletes.

Each hash shard keeps a cuckoo filter of its active digests. A digest that misses the filter is
guaranteed to be new, and its text is never shuffled. On a hit, the candidate texts are bucketed
by digest and compared, so neither a false positive nor a digest collision can merge different
documents. A filter that overflows is rebuilt with more capacity from the stored digests.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tellerhouse.llm.cuckoo import CuckooFilter, FilterOverflowError, probe_and_insert
from tellerhouse.llm.tables import (
    Batches,
    broadcast_if_small,
    get_shuffle_partitions,
    salt_column,
    store,
    texts,
)
from tellerhouse.storage import create_small_dataframe

_DIGESTS_PER_SHARD = 1_000_000
_BATCHES_PER_DEDUP_WINDOW = 64

# Matches runs of ASCII whitespace, except single spaces, which are already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_FILTER_SCHEMA = pa.schema({"shard": pa.int32(), "filter": pa.binary()})
_ENTRY_SCHEMA = "doc_id long, digest binary, keep_id long, group_size long"
_CONTENT_SCHEMA = "doc_id long, digest binary, content string"


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class DigestIndex:
    """An immutable document index. Inserts and deletes return a new index; this one stays valid.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space;
    null text is treated as empty. Every row counts towards its group, including duplicate rows and
    rows with a null id.
    """

    shards: int
    filters: DataFrame
    entries: DataFrame
    contents: DataFrame
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def empty(
        cls, spark: SparkSession, shards: int, digest: Callable = sha256
    ) -> DigestIndex:
        """Create an empty index. The shard count is fixed; use about one per million documents."""
        schemas = from_arrow_schema(_FILTER_SCHEMA), *map(
            StructType.fromDDL, (_ENTRY_SCHEMA, _CONTENT_SCHEMA)
        )
        return cls(
            shards,
            *[create_small_dataframe(spark, [], schema) for schema in schemas],
            digest,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, digest: Callable = sha256
    ) -> DigestIndex:
        table_names = "settings", "filters", "entries", "contents"
        settings, *tables = [
            spark.read.parquet(f"{folder}/{name}") for name in table_names
        ]
        return cls(settings.first()["shards"], *tables, digest)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. An unsaved index reads texts from its source tables."""
        self.filters.write.parquet(f"{folder}/filters")
        self.entries.write.parquet(f"{folder}/entries")
        partitioned = self.contents.repartitionByRange("digest", "doc_id")
        partitioned.sortWithinPartitions("digest").write.parquet(f"{folder}/contents")
        settings = self.filters.sparkSession.range(1).select(
            lit(self.shards).alias("shards")
        )
        settings.write.parquet(f"{folder}/settings")

    def groups(self) -> DataFrame:
        """Return each indexed row's ``doc_id``, ``digest``, ``group_size`` and ``keep_id``.

        ``keep_id`` is the smallest id in the duplicate group, or null if all its ids are null.
        Rows with that id are marked ``kept``.
        """
        return self.entries.withColumn("kept", equal_null("doc_id", "keep_id"))

    def insert(self, docs: DataFrame) -> DigestIndex:
        content = regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "content"
        )
        digest = self.digest(col("content")).alias("digest")
        contents = (
            texts(docs).select("doc_id", content).select("doc_id", digest, "content")
        )
        incoming = store(contents.drop("content"), "digests")
        probe_keys = self._keyed(incoming).mapInArrow(
            _drop_excess_duplicates, self._keyed(incoming).schema
        )
        hits = store(
            self._with_filters(probe_keys, _probe_filter, "digest binary"), "hits"
        )
        singletons = incoming.select("*", col("doc_id"), lit(1).cast("long"))
        updated_index = replace(
            self,
            entries=self.entries.union(singletons),
            contents=self.contents.union(contents),
        )
        existing_digests = _distinct_digests(self.entries).join(
            broadcast_if_small(hits), "digest", "left_semi"
        )
        new_digests = _distinct_digests(incoming).join(
            existing_digests, "digest", "left_anti"
        )
        return updated_index._verified(hits)._refiltered(
            new_digests, CuckooFilter.insert
        )

    def delete(self, doc_ids: DataFrame) -> DigestIndex:
        """Delete rows by ``doc_id``. If a kept row is deleted, its next duplicate is kept."""
        ids = broadcast_if_small(store(doc_ids.select("doc_id").distinct(), "deleted"))
        affected_digests = store(
            _distinct_digests(self.entries.join(ids, "doc_id", "left_semi")), "touched"
        )
        updated_index = replace(
            self,
            entries=self.entries.join(ids, "doc_id", "left_anti"),
            contents=self.contents.join(ids, "doc_id", "left_anti"),
        )._verified(affected_digests)
        orphaned_digests = affected_digests.join(
            _distinct_digests(updated_index.entries), "digest", "left_anti"
        )
        return updated_index._refiltered(orphaned_digests, CuckooFilter.delete)

    def _verified(self, digests: DataFrame) -> DigestIndex:
        """Regroup rows with the given digests by text. Large groups are salted across buckets."""
        bucket_cols = ["digest", "salt"]
        entries, contents = (
            df.withColumn("salt", salt_column(df, "doc_id"))
            for df in (self.entries, self.contents)
        )
        buckets = (
            entries.select(bucket_cols)
            .distinct()
            .join(broadcast_if_small(digests), "digest")
        )
        buckets = broadcast_if_small(store(buckets, "buckets"))
        candidates = store(contents.join(buckets, bucket_cols, "left_semi"), "suspects")
        content_window = Window.partitionBy("digest", "content")
        group_stats = candidates.groupBy(*bucket_cols, "content").agg(
            F.min(F.min("doc_id")).over(content_window).alias("keep_id"),
            F.sum(count("*")).over(content_window).alias("group_size"),
        )
        entry_cols = self.entries.columns
        verified = candidates.join(group_stats, [*bucket_cols, "content"]).select(
            entry_cols
        )
        unchanged = entries.join(buckets, bucket_cols, "left_anti").select(entry_cols)
        return replace(self, entries=store(unchanged.union(verified), "entries"))

    def _refiltered(self, digests: DataFrame, operation: Callable) -> DigestIndex:
        """Apply ``operation`` to the filters, rebuilding any that overflow from the entries."""

        def update_shard(rows: pa.Table, stored: pa.Table) -> pa.Table:
            shard = (rows if len(rows) else stored)["shard"][:1]
            cuckoo = _load_filter(stored)
            try:
                operation(cuckoo, rows["key"].to_numpy())
            except FilterOverflowError:
                return pa.table([shard, [None]], _FILTER_SCHEMA)
            return pa.table([shard, [cuckoo.to_bytes()]], _FILTER_SCHEMA)

        schema = from_arrow_schema(_FILTER_SCHEMA)
        filters = store(
            self._with_filters(self._keyed(digests), update_shard, schema), "filters"
        )
        overflowed_shards = filters.where(isnull("filter")).select("shard")
        if not overflowed_shards.isEmpty():
            keys = (
                self._keyed(self.entries)
                .join(broadcast_if_small(overflowed_shards), "shard")
                .distinct()
            )
            resized = store(
                keys.groupBy("shard").applyInArrow(_rebuild, schema), "filters"
            )
            filters = filters.where(isnotnull("filter")).union(resized)
        return replace(self, filters=filters)

    def _keyed(self, rows: DataFrame) -> DataFrame:
        shard = pmod(F.hash("digest"), lit(self.shards))
        return rows.select(
            shard.alias("shard"), "digest", xxhash64("digest").alias("key")
        )

    def _with_filters(
        self, rows: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = rows.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return cogrouped.applyInArrow(func, schema)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Build a new index of ``docs`` and return its duplicate ``groups``."""
    shards = max(get_shuffle_partitions(docs), docs.count() // _DIGESTS_PER_SHARD)
    return DigestIndex.empty(docs.sparkSession, shards).insert(docs).groups()


def _distinct_digests(rows: DataFrame) -> DataFrame:
    return rows.select("digest").distinct()


def _drop_excess_duplicates(batches: Batches) -> Batches:
    """Drop extra duplicates before the shuffle: two rows per digest are enough for a filter hit."""
    for batch_group in batched(batches, _BATCHES_PER_DEDUP_WINDOW):
        batch = pa.concat_batches(batch_group).sort_by("digest")
        digests = batch["digest"].dictionary_encode().indices.to_numpy()
        keep_mask = np.ones(len(batch), bool)
        keep_mask[2:] = digests[2:] != digests[:-2]
        yield batch.filter(keep_mask)


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return (
        CuckooFilter.from_bytes(stored["filter"][0].as_py())
        if len(stored)
        else CuckooFilter()
    )


def _probe_filter(arrivals: pa.Table, stored: pa.Table) -> pa.Table:
    keys = arrivals["key"].to_numpy()
    hits = _load_filter(stored).contains(keys) | probe_and_insert(keys)
    return pa.table({"digest": arrivals["digest"].filter(hits).unique()})


def _rebuild(rows: pa.Table) -> pa.Table:
    resized = CuckooFilter.holding(rows["key"].to_numpy())
    return pa.table([rows["shard"][:1], [resized.to_bytes()]], _FILTER_SCHEMA)
