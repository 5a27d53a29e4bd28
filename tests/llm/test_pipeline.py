"""Tests for each corpus pipeline stage. The injected low-quality texts and credential are synthetic."""

import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankstrata.llm.queries import read_table
from bankstrata.sources.scratch import materialize
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, apply_random_edits, generate_text

CLEAN_DOCS = {n: generate_text(n, 120) for n in range(30)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 120).upper().replace(" ", "!! ") for n in range(30, 45)
}
INJECTED_DOCS = {
    50: CLEAN_DOCS[0].capitalize(),
    51: apply_random_edits(CLEAN_DOCS[1], 1, 2),
    52: f"{generate_text(52, 120)} password: made.up.value",
    53: None,
    54: generate_text(54, 2_000),
}


def write_corpus(spark, corpus_dir: Path, texts_by_id: dict) -> str:
    docs_df = documents(spark, texts_by_id.items()).withColumns(
        {
            "lang": F.lit("en"),
            "source": F.lit("test"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs_df.coalesce(2).write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(n, int(n in CLEAN_DOCS)) for n in texts_by_id if n < 42]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list:
    """Return the input documents followed by the output of each pipeline stage."""
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS,
    )
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def test_each_stage_removes_only_expected_documents(outputs):
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} for df in outputs
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{*LOW_QUALITY_DOCS, 53}, {0}, {51}, set(), set()]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_redacts_credential_and_leaves_other_rows_unchanged(outputs):
    redacted_text = INJECTED_DOCS[52].replace("made.up.value", "[REDACTED]")
    changed_rows = set(collect_sorted_rows(outputs[4])) - set(
        collect_sorted_rows(outputs[0])
    )
    assert changed_rows == {(52, redacted_text, "en", "test", len(redacted_text))}


def test_packed_tokens_match_retained_documents(outputs, tokenizer):
    token_bytes_by_id = dict.fromkeys(
        dict(collect_sorted_rows(outputs[4], "doc_id", "text")), b""
    )
    for doc_id, _, token_ids in collect_sorted_rows(
        outputs[5], "doc_id", "piece", "ids"
    ):
        token_bytes_by_id[doc_id] += token_ids
    for doc_id, text in collect_sorted_rows(outputs[4], "doc_id", "text"):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert token_bytes_by_id[doc_id] == struct.pack(
            f"<{len(token_ids)}I", *token_ids
        )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []
