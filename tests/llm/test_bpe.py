"""Test BPE encoding and decoding against the `tokenizers` library as a reference."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankstrata.llm import bpe
from bankstrata.llm.queries import token_round_trip
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    *"aaa abab 's 'RE n't ''ll 3.14 ²½ ªº µ ß É é ́ Σ İ ǅ ﬁ 한 하 ---".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endof </w>".split(),
    *" \t\n\x0b\x1c\x85\xa0\xad᠎  ​﻿\x00\x7f",
]


def expected_ids(tokenizer, texts) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(
    vocabulary, tokenizer, texts
):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == expected_ids(tokenizer, texts)
    expected_texts = tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert vocabulary.decode(ids).to_pylist() == expected_texts


def test_word_splitting_matches_reference_for_latin_characters(vocabulary, tokenizer):
    texts = [f"a{c}b 1{c}2 ,{c}, {c}{c} '{c}" for c in map(chr, range(0x250))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_ids(
        tokenizer, texts
    )


def test_repeated_symbols_merge_left_to_right(vocabulary, tokenizer):
    texts = [
        symbol * count
        for symbol in ("a", "o", "!", "ha", "😀")
        for count in range(1, 40)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_ids(
        tokenizer, texts
    )


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    docs = with_clashing_columns(documents(spark, rows)).coalesce(2)
    actual = bpe.decode(
        with_clashing_columns(bpe.encode(docs, vocabulary)), vocabulary
    ).collect()
    reference_ids = expected_ids(tokenizer, [text for _, text in rows])
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, token_ids) for (doc_id, _), token_ids in zip(rows, reference_ids)
    ]
    assert [row.decoded for row in actual] == tokenizer.decode_batch(reference_ids)
    assert bpe.round_trip(docs, vocabulary).collect() == actual
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_decode_skips_null_and_out_of_range_ids(spark, vocabulary):
    encoded_df = make_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [0, None, -5, 10**6, 1])]
    )
    assert collect_sorted_rows(
        bpe.decode(encoded_df, vocabulary), "doc_id", "decoded"
    ) == [(1, ""), (2, '! "')]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(
            str(Path(bpe.get_default_vocabulary_path()).with_name("byte_bpe_50k.json"))
        )


def test_corpus_round_trip_matches_reference(spark, corpus, corpus_texts, tokenizer):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(
            corpus_texts, expected_ids(tokenizer, corpus_texts.values())
        )
    ]
    assert collect_sorted_rows(token_round_trip(spark, corpus)) == sorted(expected)
