"""Language identification by cross-parsing.

Each text is greedily parsed into the longest phrases that occur in a language's reference text,
using a suffix automaton that takes one step per byte. The fewer bits needed to encode the phrases,
the closer the language. Based on Ziv and Merhav, "A Measure of Relative Entropy between
Individual Sequences with Application to Universal Classification" (1993).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.blocks import map_texts, lengths_to_offsets, to_utf8_bytes
from bankstrata.llm.suffix_automaton import (
    PADDING,
    count_phrases,
    build_suffix_automaton,
)
from bankstrata.sources.literals import create_literal_df

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Texts are split into windows of this size for vectorized parsing. Phrases never span windows.
WINDOW_BYTES = 256

SPACE = ord(" ")
MODEL_SCHEMA = "lang string, reference_bytes long, edges binary"


def train_language_identifier(
    labelled_docs: DataFrame,
    passages: int = 256,
    passage_chars: int = 256,
    max_languages: int = 500,
) -> DataFrame:
    """Train a model with one row per `lang`, holding a suffix automaton built from its `text`.

    Each reference text is a bounded sample: about `passages` rows per language, selected by text
    hash, with `passage_chars` characters taken from a hash-derived offset in each. Duplicates count
    once. Rows with a null language or no letters are ignored. The model is sent to every executor
    and takes about 1.5 MB per language, so exceeding `max_languages` raises ValueError. It can be
    stored as Parquet.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    text_hash = F.xxhash64("text")
    start = F.pmod(
        text_hash, F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    )
    candidates = valid_docs.select(
        "lang",
        (text_hash / 2.0**64 + 0.5).alias("draw"),
        F.make_valid_utf8(F.substring("text", start + 1, passage_chars)).alias(
            "passage"
        ),
    )
    text_counts = candidates.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    count_rows = [
        row.asDict() for row in text_counts.limit(max_languages + 1).collect()
    ]
    if len(count_rows) > max_languages:
        raise ValueError(f"More than {max_languages} languages are labelled")
    count_lookup = create_literal_df(
        labelled_docs.sparkSession, count_rows, "lang string, texts long"
    )
    sample = (
        candidates.join(F.broadcast(count_lookup), "lang")
        .select("lang", "passage", F.expr("draw * texts").alias("place"))
        .filter(F.col("place") < passages)
        .distinct()
        .orderBy("place", "lang", "passage")
        .limit(2 * passages * len(count_rows))
    )
    return sample.groupBy("lang").applyInArrow(_build_language_automaton, MODEL_SCHEMA)


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text.

    The score is the predicted language's softmax probability, where each additional phrase makes a
    language e times less likely. Ties go to the language that sorts first. The result is `und` with
    score 0 if the text is null or has no letters, or if the model is empty. Null ids and duplicate
    rows are preserved.
    """
    languages = sorted(
        map(tuple, model.select("lang", "reference_bytes", "edges").collect())
    )
    labels = pa.array([lang for lang, _, _ in languages] + [UNDETERMINED])
    # A phrase is encoded as its position in the reference text and its length.
    phrase_bits = np.log2([size * WINDOW_BYTES for _, size, _ in languages])
    automata = [np.frombuffer(edges, "<i4").reshape(-1, 3) for _, _, edges in languages]

    def predict_batch(texts: pa.Array) -> list:
        if not automata:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        windows, window_offsets = _split_into_windows(*_normalize_texts(texts))
        phrase_counts = [
            np.add.reduceat(count_phrases(edges, windows), window_offsets)
            for edges in automata
        ]
        costs = np.stack(phrase_counts, axis=1) * (phrase_bits / phrase_bits.mean())
        confidence = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, costs.argmin(axis=1), len(automata))
        return [labels.take(label_indices), confidence * has_letter]

    return map_texts(docs, predict_batch, "lang_pred string, score double")


def _build_language_automaton(sample: pa.Table) -> pa.Table:
    reference, _ = _normalize_texts(sample["passage"].combine_chunks().sort())
    edges = build_suffix_automaton(reference.tobytes()).astype("<i4").tobytes()
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "reference_bytes": [len(reference)],
            "edges": [edges],
        }
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, put a single space around each word, and return bytes and offsets.

    ASCII digits, punctuation and control characters are treated as spaces.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = to_utf8_bytes(pc.binary_join_element_wise("", lowercased, "", " "))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    return np.where(in_word, data, SPACE)[keep_mask], lengths_to_offsets(lengths)


def _split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one `WINDOW_BYTES` window per column, and each text's first column."""
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // WINDOW_BYTES))
    window_lengths = np.full(window_offsets[-1], WINDOW_BYTES)
    window_lengths[window_offsets[1:] - 1] = (lengths - 1) % WINDOW_BYTES + 1
    windows = np.full((len(window_lengths), WINDOW_BYTES), PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < window_lengths[:, None]] = data
    return np.ascontiguousarray(windows.T), window_offsets[:-1]
