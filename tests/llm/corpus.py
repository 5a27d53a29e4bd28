"""Synthetic test documents and reference implementations of the operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.plain_sql import load_sql
from tests.build import make_df

# Column names used by the operators, for testing name collisions.
CLASHING_COLUMN_NAMES = (
    "row hash bytes slot home salt rank count key node digest signature kept keep_id score "
    "predicted spans ids length n y wanted_id component_id lang_pred quality"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "\x00",
    "İstanbul ΟΔΟΣ 中文 😀",
    "a" * 50_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name
        for name in (*CLASHING_COLUMN_NAMES, "dotted.name")
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("unrelated").alias(name) for name in extra_columns))


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi ta ne ru so li pe da"
) -> str:
    rng = random.Random(seed)
    syllable_choices = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_choices, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def run_reference_sql(folder: str, query_name: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(table_name, pq.read_table(f"{folder}/{table_name}.parquet"))
        return pa.table(connection.sql(load_sql("llm", query_name)))


def compute_reference_shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 4, bool(words)))
    return frozenset(b" ".join(words[start : start + 5]) for start in starts)


def cluster_brute_force(texts: Mapping[int, str | None]) -> list[tuple]:
    """Cluster by pairwise Jaccard similarity; return `(doc_id, n_shingles, component_id, kept)`."""
    shingles = {
        doc_id: compute_reference_shingles(text) for doc_id, text in texts.items()
    }
    neighbors = defaultdict(list)
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if intersection_size and 4 * intersection_size >= 3 * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    component_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (node, len(shingles[node]), component_ids[node], node == component_ids[node])
        for node in sorted(shingles)
    ]
