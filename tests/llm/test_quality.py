"""Tests for the nearest-neighbour quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankstrata.llm.quality import (
    drop_low_quality,
    embed_texts,
    score_quality,
    train_quality_model,
)
from bankstrata.llm.queries import document_quality, read_table
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int, num_words: int = 80) -> str:
    text = generate_text(seed, num_words)
    return [text.upper().replace(" ", "!! "), f"{text.split()[0]} " * num_words][
        seed % 2
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        generate_text(n, 80) if n < 60 else generate_low_quality_text(n)
        for n in range(100)
    ]
    edge_case_labels = [(None, 1), (100, 1), (101, None), (5, 1), (6, 7), (999, 0)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n < 60)) for n in range(100)] + edge_case_labels
    )
    edge_case_rows = [(5, texts[5]), (100, None), (101, "x"), (None, "y")]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows])
    return with_clashing_columns(docs_df), with_clashing_columns(labels_df)


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(*labelled)


def test_training_ignores_invalid_labels_and_respects_max_examples(labelled, model):
    assert model.labels.tolist() == [1] * 60 + [0] * 40
    assert 9 <= len(train_quality_model(*labelled, max_examples=10).examples) <= 10


def test_scores_match_brute_force_weighted_knn(spark, model):
    texts = [
        f"{generate_text(n, 4 * n)} {generate_low_quality_text(n, 90 - 4 * n)}"
        for n in range(1, 22)
    ]
    expected = []
    for vector in embed_texts(pa.array(texts), model):
        neighbours = sorted(zip(model.examples @ vector, model.labels), reverse=True)[
            :30
        ]
        expected.append(
            sum(weight * label for weight, label in neighbours)
            / sum(weight for weight, _ in neighbours)
        )
    actual = collect_sorted_rows(
        score_quality(documents(spark, enumerate(texts)), model, neighbours=30)
    )
    assert [score for _, score, _ in actual] == pytest.approx(expected)
    assert any(0 < score < 1 for score in expected)


def test_score_includes_all_tied_neighbours(spark):
    docs_df = documents(spark, [(n, "the same text") for n in range(4)])
    model = train_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, [(n, int(n > 0)) for n in range(4)])
    )
    assert score_quality(docs_df, model, neighbours=1).first().score == pytest.approx(
        0.75
    )


def test_edge_case_texts_are_scored_and_blank_texts_score_zero(spark, model):
    docs_df = with_clashing_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    actual = collect_sorted_rows(score_quality(docs_df, model))
    assert actual[:3] == [(0, 0.0, 0), (1, 0.0, 0), (2, 0.0, 0)] and len(actual) == len(
        EDGE_CASE_TEXTS
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_filter_scores_full_text_and_leaves_retained_rows_unchanged(spark, model):
    clean_text = generate_text(500, 80)
    mixed_quality_text = (
        f"{generate_text(501, 2_000)} {generate_low_quality_text(502, 60_000)}"
    )
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, mixed_quality_text),
        (None, clean_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    retained_df = drop_low_quality(docs_df, model)
    assert retained_df.columns == docs_df.columns and collect_sorted_rows(
        retained_df, "doc_id"
    ) == [(1,), (1,), (None,)]


def test_empty_model_accepts_non_blank_texts(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "")])
    model = train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(score_quality(docs_df, model)) == [
        (1, 0.5, 1),
        (2, 0.0, 0),
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    predictions = collect_sorted_rows(document_quality(spark, corpus))
    labels_df = read_table(spark, corpus, "labels")
    true_labels = dict(collect_sorted_rows(labels_df, "doc_id", "quality"))
    for label in (0, 1):
        is_correct = [
            row[3] == label
            for row in predictions
            if row[1] and true_labels.get(row[0]) == label
        ]
        assert len(is_correct) >= 10 and np.mean(is_correct) >= 0.9

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, held_out, *_ in predictions if held_out]
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(is_held_out.cast("int") - F.col("quality"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = (
        read_table(spark, corpus, "documents").select("doc_id", "text").repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(document_quality(spark, str(tmp_path))) == predictions
