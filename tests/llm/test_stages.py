from __future__ import annotations

from random import Random

import corpus_pipeline
from tellerhouse.llm import stages
from tests.llm.support import make_documents, read_sample_rows
from tests.support.banks import assert_same_rows, collect_rows


def make_labelled_documents(spark, rows):
    return make_documents(spark, rows, ", lang string")


def test_pipeline_packs_deduplicated_documents_with_identified_language(
    spark, tmp_path
):
    rng = Random(11)
    vocab_by_lang = {
        doc["lang"]: doc["text"].split() for doc in read_sample_rows("documents")
    }
    rows = [
        (doc_id, " ".join(rng.choices(vocab_by_lang[lang], k=200)), lang)
        for doc_id, lang in enumerate(list(vocab_by_lang) * 10)
    ]
    words = rows[2][1].split()
    rows += [
        (40, " ".join(words[:100] + words[:99:-1]), None),
        (41, None, "en"),
        (42, "123 456", "en"),
        (43, rows[1][1].replace(" ", "\n"), None),
        (44, " ".join(["Changed", *words[1:]]), None),
        (45, "Hyvää huomenta, kyllä täällä järvellä kesäyö kuluu nopeasti", None),
        rows[3],
    ]
    make_labelled_documents(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    assert_same_rows(first_pieces_df.select("doc_id"), zip(range(41)))


def test_filters_preserve_all_columns_without_broadcast_joins(cramped):
    rows = [(1, "one", "en")] * 2 + [
        (2, "one", None),
        (None, "two", "en"),
        (3, "", "en"),
    ]
    docs_df = make_labelled_documents(cramped, rows)
    identified_df = stages.keep_identified(cramped, docs_df, "")
    deduplicated_df = stages.drop_exact_copies(cramped, docs_df, "")
    assert (
        identified_df.schema == docs_df.schema
        and deduplicated_df.dtypes == docs_df.dtypes
    )
    assert_same_rows(identified_df, collect_rows(docs_df)[:4])
    assert_same_rows(
        deduplicated_df, [collect_rows(docs_df)[index] for index in (0, 3, 4)]
    )


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs_df = make_labelled_documents(
        spark, [(1, "été", None), (2, "42", None), (3, None, None)]
    )
    assert collect_rows(
        stages.keep_identified(spark, docs_df, "").select("doc_id")
    ) == [(1,)]


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_labelled_documents(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
