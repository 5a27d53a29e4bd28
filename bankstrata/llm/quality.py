"""Document quality scoring with a k-nearest neighbours classifier.

Texts are bags of hashed terms, weighted by inverse document frequency and projected onto the top
singular vectors of the labelled sample (latent semantic analysis, Deerwester et al. 1990). Search
is brute force over all labelled vectors, one block at a time, and needs no index or shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.blocks import (
    EncodedWords,
    hash_strings,
    to_list_array,
    map_texts,
    split_words,
)
from bankstrata.llm.selection import exclude_by_ids
from bankstrata.sources.scratch import materialize

ACCEPTANCE_THRESHOLD = 0.5

# Each word yields four terms: the word, its shape (`Xx,` for `Hello,`), its length and the distance
# to its previous occurrence in the text. The last three generalize to unseen topics and languages.
WORD_TERMS = 256
SHAPE_TERMS = 224
LENGTH_TERMS = 16
REPEAT_TERMS = 16
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS + REPEAT_TERMS
WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "x"),
    (r"\p{Lu}+", "X"),
    (r"\p{N}+", "9"),
)

# Coordinates are quantized to multiples of this step, so that dot products are exact and a score
# does not depend on which block its text is processed in.
QUANTIZATION_STEP = 2.0**-24
PRODUCTS_PER_BLOCK = 1 << 18


class QualityModel(NamedTuple):
    """The projection from terms to latent space, and the labelled examples as latent unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 32
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_examples` are sampled by id hash, which bounds the model size at
    `max_examples * dimensions` values. Null ids, other label values and texts without words are
    ignored. Multiple labels for the same id are averaged.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("y"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        term_weights = _compute_term_weights(texts).astype(np.float32)
        return [
            to_list_array(
                term_weights.ravel(), np.arange(len(term_weights) + 1) * NUM_TERMS
            )
        ]

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id", "left_semi"
    )
    sample = (
        map_texts(sampled_docs, featurize_batch, "terms array<float>")
        .groupBy("doc_id")
        .agg(F.max("terms").alias("terms"))
        .filter("array_max(terms) > 0")
        .join(F.broadcast(sampled_labels), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    term_weights = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    )
    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
    )
    tfidf = _normalize_rows(term_weights * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(term_weights))]
    )
    return QualityModel(
        projection, _project_to_latent(term_weights, projection), sample["y"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 9
) -> DataFrame:
    """Score each row's full text and return `doc_id`, `score` and `predicted` (1 if score >= 0.5).

    The score is the mean label of the `neighbours` nearest examples, weighted by cosine similarity
    and including ties with the last neighbour. Texts that are null or have no words score 0. Texts
    with no similar example (for instance, if the model is empty) score 0.5 and are accepted.
    Null ids and duplicate rows are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        projection, examples, labels = broadcast_model.value
        term_weights = _compute_term_weights(texts)
        vectors = _project_to_latent(term_weights, projection)
        scores = np.full(len(texts), ACCEPTANCE_THRESHOLD)
        if len(examples):
            block_size = max(1, PRODUCTS_PER_BLOCK // len(examples))
            for start in range(0, len(vectors), block_size):
                similarities = vectors[start : start + block_size] @ examples.T
                scores[start : start + block_size] = _compute_knn_scores(
                    similarities, labels, neighbours
                )
        return [scores * term_weights.any(axis=1)]

    scored_docs = map_texts(docs, score_batch, "score double")
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return accepted rows unchanged. Rows sharing an id are dropped only if all are rejected."""
    predictions = (
        score_quality(docs, model)
        .groupBy("doc_id")
        .agg(F.max("predicted").alias("predicted"))
    )
    return exclude_by_ids(docs, materialize(predictions.filter("predicted = 0")))


def embed_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Embed texts as unit vectors in the model's latent space, to help explain their scores."""
    return _project_to_latent(_compute_term_weights(texts), model.projection)


def _compute_knn_scores(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    kth = max(0, similarities.shape[1] - neighbours)
    cutoff = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]], QUANTIZATION_STEP
    )
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= cutoff), similarities.shape[1]
    )
    weights = similarities[rows, neighbour_indices]
    total_weight = np.bincount(rows, weights, len(similarities))
    positive_weight = np.bincount(
        rows, weights * labels[neighbour_indices], len(similarities)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(total_weight), ACCEPTANCE_THRESHOLD),
        where=total_weight > 0,
    )


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix holding the square root of each term count."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    lengths = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), LENGTH_TERMS) - 1
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))

    def hash_terms(strings: pa.Array, num_buckets: int) -> np.ndarray:
        return (hash_strings(strings) % num_buckets).astype(np.int16)[words.codes]

    def count_terms(terms: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = text_indices * num_buckets + terms
        return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
            -1, num_buckets
        )

    term_counts = [
        count_terms(hash_terms(words.vocabulary, WORD_TERMS), WORD_TERMS),
        count_terms(hash_terms(shapes, SHAPE_TERMS), SHAPE_TERMS),
        count_terms(lengths[words.codes], LENGTH_TERMS),
        count_terms(_compute_repeat_terms(words, text_indices), REPEAT_TERMS),
    ]
    return np.sqrt(np.hstack(term_counts))


def _compute_repeat_terms(words: EncodedWords, text_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the text, or 0."""
    sorted_keys = np.sort(
        (words.codes.astype(np.int64) << 32) | np.arange(len(words.codes))
    )
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (
        np.diff(text_indices[positions]) == 0
    )
    terms = np.zeros(len(positions), np.int16)
    terms[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return np.minimum(terms, REPEAT_TERMS - 1)


def _project_to_latent(term_weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.round(_normalize_rows(term_weights @ projection) / QUANTIZATION_STEP)
        * QUANTIZATION_STEP
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return np.divide(rows, norms, out=rows, where=norms > 0)
