"""Extract the main text of web pages using a graphical model over their DOM trees.

A node is labelled *content* if it is or contains main text. Pairwise potentials link each node to
its parent, so well-written paragraphs in a comment section are dropped while one-word lines in an
article are kept. The output consists of blocks whose marginal content probability exceeds 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from tellerhouse.llm.arrays import (
    MEGABYTE,
    to_list_array,
    split_batches_by_size,
    list_lengths,
    offsets,
)
from tellerhouse.llm.page_features import N_FEATURE_GROUPS, N_FEATURES, PageBatch
from tellerhouse.llm.tables import Batches, map_batches
from tellerhouse.llm.tree_model import Trees, fit_weights, compute_potentials

_HTML_BYTES_PER_BATCH = 2 * MEGABYTE

_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "text": pa.string()})
_EXAMPLE_SCHEMA = pa.schema(
    dict.fromkeys(["parents", "depths", "states", "features"], pa.list_(pa.int32()))
)
_EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


@dataclass(frozen=True)
class PageModel:
    """Model weights, indexed by parent state, node state and feature."""

    weights: np.ndarray


def fit_page_model(
    labelled_df: DataFrame, max_pages: int = 1000, max_nodes: int = 2000
) -> PageModel:
    """Fit a model on page ``html`` labelled with its main ``text`` (blocks separated by blank lines).

    Samples up to ``max_pages`` non-null rows by hash, then drops pages with more than
    ``max_nodes`` nodes. Raises ``ValueError`` if no training examples remain.
    """

    def build_examples(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "html", _HTML_BYTES_PER_BATCH):
            pages = PageBatch(batch["html"].to_pylist())
            target_blocks = [
                set(text.split("\n\n")) for text in batch["text"].to_pylist()
            ]
            is_content = np.zeros(len(pages.page), bool)
            for leaf, text in pages.texts.items():
                is_content[leaf] = text in target_blocks[pages.page[leaf]]
            parents = (pages.trees.parents - pages.roots[pages.page]).clip(-1)
            states = pages.trees.subtree_sums(is_content).clip(max=1)
            bounds = np.append(pages.roots, len(parents))
            columns = [
                to_list_array(values, bounds)
                for values in (parents, pages.depths, states)
            ]
            features = to_list_array(
                pages.features().ravel(), bounds * N_FEATURE_GROUPS
            )
            yield pa.record_batch([*columns, features], _EXAMPLE_SCHEMA)

    sample_df = _sample_pages(labelled_df.select("html", "text").dropna(), max_pages)
    examples_df = map_batches(sample_df, build_examples, _EXAMPLE_SCHEMA)
    examples = examples_df.filter(size("states") <= max_nodes).toArrow()
    if not len(examples):
        raise ValueError("There is no labelled page to learn from")
    list_arrays = [column.combine_chunks() for column in examples.columns]
    parents, depths, states, features = (
        array.flatten().to_numpy() for array in list_arrays
    )
    node_counts = list_lengths(list_arrays[0])
    parents = np.where(
        parents < 0, -1, parents + np.repeat(offsets(node_counts)[:-1], node_counts)
    )
    features = features.reshape(-1, N_FEATURE_GROUPS)
    return PageModel(fit_weights(Trees(parents, depths), features, states, N_FEATURES))


def label_by_markup(pages_df: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample pages and automatically label those whose main text is in a single ``article`` element."""

    def label_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "html", _HTML_BYTES_PER_BATCH):
            pages = PageBatch(batch["html"].to_pylist())
            yield pa.record_batch(
                [batch["html"], pages.joined(pages.marked_up())], _LABELLED_SCHEMA
            )

    sample_df = _sample_pages(pages_df.select("html").dropna(), max_pages)
    return map_batches(sample_df, label_batches, _LABELLED_SCHEMA).filter(
        col("text") != ""
    )


def extract_text(pages_df: DataFrame, model: PageModel) -> DataFrame:
    """Return the ``page_id``, ``url`` and extracted main ``text`` of each page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Null or empty HTML, or a page with no main text, yields an empty string.
    Pages may be of any length or depth and need not be well-formed. IDs may be null or duplicated.
    """
    weights = model.weights

    def extract_from_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "html", _HTML_BYTES_PER_BATCH):
            pages = PageBatch(batch["html"].to_pylist())
            content_probs = pages.trees.marginals(
                compute_potentials(weights, pages.features())
            )[:, 1].sum(0)
            text = pages.joined(content_probs > 0.5)
            yield pa.record_batch(
                [batch["page_id"], batch["url"], text], _EXTRACTED_SCHEMA
            )

    input_df = pages_df.select(col("page_id").cast("long"), "url", "html")
    return map_batches(input_df, extract_from_batches, _EXTRACTED_SCHEMA)


def _sample_pages(pages_df: DataFrame, sample_size: int) -> DataFrame:
    return (
        pages_df.withColumn("lot", xxhash64("html"))
        .orderBy("lot")
        .limit(sample_size)
        .drop("lot")
    )
