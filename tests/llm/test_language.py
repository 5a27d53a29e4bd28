"""Tests for suffix automata, cross-parsing and language identification, using synthetic languages."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankstrata.llm.language import identify_languages, train_language_identifier
from bankstrata.llm.queries import document_languages, read_table
from bankstrata.llm.suffix_automaton import count_phrases, build_suffix_automaton
from bankstrata.sources.scratch import materialize
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns

SYLLABLES = {
    "soft": "la li lo ma mi na",
    "hard": "krz tsk grr ach üt",
    "far": "山 川 の 水 火",
}
LABELLED_SCHEMA = "lang string, text string"


def count_phrases_brute_force(reference: bytes, text: bytes) -> int:
    num_phrases = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in reference)
        num_phrases, text = num_phrases + 1, text[max(match_length, 1) :]
    return num_phrases


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("abc", max_size=40), st.lists(st.text("abcd", max_size=30), min_size=1))
def test_automaton_phrase_counts_match_brute_force(reference, texts):
    windows = np.array(
        [list(text.encode().ljust(30, b"\0")) for text in texts], np.uint8
    ).T
    actual = count_phrases(build_suffix_automaton(reference.encode()), windows)
    assert actual.tolist() == [
        count_phrases_brute_force(reference.encode(), t.encode()) for t in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    invalid_rows = [(None, "unlabelled"), ("mute", None), ("mute", "123")]
    return materialize(
        train_language_identifier(
            with_clashing_columns(make_df(spark, LABELLED_SCHEMA, rows + invalid_rows))
        )
    )


def test_language_identification_handles_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € … 😀"),
        (4, "LALI, MANA!"),
        (5, "水火"),
        (5, "水火"),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, (None, "krzach üttsk")]))
    actual = collect_sorted_rows(identify_languages(docs_df, model))
    assert [lang for _, lang, _ in actual] == ["und"] * 3 + [
        "soft",
        "far",
        "far",
        "hard",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )
    assert collect_sorted_rows(model, "lang") == [("far",), ("hard",), ("soft",)]
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text(1, 20_000, SYLLABLES['soft'])} {generate_text(2, 60_000, SYLLABLES['hard'])}"
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, text)]), model)
    ) == [(1, "hard", 1.0)]


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs_df = documents(spark, [(1, "same words")])
    tied_model = train_language_identifier(
        make_df(spark, LABELLED_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    assert collect_sorted_rows(identify_languages(docs_df, tied_model)) == [
        (1, "a", 0.5)
    ]
    empty_model = train_language_identifier(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_rows(identify_languages(docs_df, empty_model)) == [
        (1, "und", 0.0)
    ]


def test_training_limits_reference_size_and_retains_rare_languages(spark):
    majority_rows = [
        ("soft", generate_text(n, 30, SYLLABLES["soft"])) for n in range(2_000)
    ]
    labelled_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [*majority_rows, *majority_rows[:1] * 1_000, ("hard", "krzach üttsk")],
    )
    sizes = dict(
        collect_sorted_rows(
            train_language_identifier(labelled_df, 40, 50), "lang", "reference_bytes"
        )
    )
    assert 20 * 50 < sizes["soft"] < 80 * 50 and sizes["hard"] == len(
        " krzach üttsk ".encode()
    )
    with pytest.raises(ValueError, match="languages"):
        train_language_identifier(labelled_df, max_languages=1)


def test_identifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    predictions = collect_sorted_rows(document_languages(spark, corpus))
    table = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")
    is_correct = [
        row[2] == lang
        for row, lang in zip(predictions, table["lang"].to_pylist())
        if row[1]
    ]
    assert (
        len(predictions) == len(table)
        and len(is_correct) > 200
        and np.mean(is_correct) >= 0.99
    )

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, held_out, *_ in predictions if held_out]
    )
    docs_df = read_table(spark, corpus, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(document_languages(spark, str(tmp_path))) == predictions
