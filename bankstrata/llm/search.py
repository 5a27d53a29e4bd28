"""Exact top-k inner-product search with a KD-tree per shard.

The index is a table of one tree per shard and is never shuffled: queries are broadcast in blocks of
bounded size. Each query first searches one shard, and its kth hit there becomes the initial pruning
threshold. Every task tightens it from tree to tree and prunes candidates that cannot reach it.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.kd_tree import Hit, KdTree, KDTreeSearcher
from bankstrata.operators.dedup import first_per_key, top_n_per_key
from bankstrata.sources.scratch import materialize, create_scratch_folder

HITS_SCHEMA = "query_id long, vec_id long, score long"
RANKED_HITS_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`; null or non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, leaf_rows: int = 256
) -> DataFrame:
    """Build a `tree` for each `shard` of about `shard_rows` rows of `vec_id` and integer `vector`.

    Rows with a null id, vector or component are dropped, and duplicate ids keep the smallest
    vector. Rows are hash-partitioned by id, so duplicate vectors spread evenly. The index
    can be stored as Parquet.
    """
    points = materialize(_clean_vectors(vectors))
    num_shards = max(1, ceil(points.count() / shard_rows))

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KdTree.build(
            shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"]), leaf_rows
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    sharded = points.withColumn(
        "shard", _hash_partition_id("vec_id", num_shards)
    ).groupBy("shard")
    return materialize(sharded.applyInArrow(build_tree, "shard long, tree binary"))


def search_top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, `rank` (1-based), `vec_id`, `score`.

    `queries` is cleaned as in `build_index` and broadcast in blocks of about `block_rows` rows.
    Ties are broken by smallest `vec_id`, and `skip_own` excludes the query's own id from its hits.
    If there are fewer than `k` candidates, all are returned. Shorter vectors are zero-padded, and
    scores that overflow 64 bits saturate.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    results_path = create_scratch_folder(spark, "neighbours").path
    seed_shard = index.select("tree").first()
    if seed_shard is not None:
        seeded_queries = materialize(
            _with_pruning_thresholds(
                _clean_vectors(queries), seed_shard.tree, k, skip_own
            )
        )
        num_blocks = ceil(seeded_queries.count() / block_rows)
        for block_id in range(num_blocks):
            block = seeded_queries.filter(
                _hash_partition_id("vec_id", num_blocks) == block_id
            ).toArrow()
            broadcast_block = spark.sparkContext.broadcast(block)
            hits = _search_trees(index, broadcast_block, k, skip_own)
            ranked = top_n_per_key(
                hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            )
            ranked.write.parquet(results_path, mode="append")
            broadcast_block.destroy()
    return spark.read.schema(RANKED_HITS_SCHEMA).parquet(results_path)


class _QueryBlock:
    """A block of queries and their running top-k hits across the trees searched so far."""

    def __init__(self, queries: pa.Table, k: int, skip_own: bool):
        self.ids = queries["vec_id"].to_pylist()
        self._vectors = _to_padded_matrix(queries["vector"])
        self.best: list[list[Hit]] = [[] for _ in self.ids]
        self._bars = [
            threshold and (-threshold[0], threshold[1])
            for threshold in queries["bar"].to_pylist()
        ]
        self._largest = np.abs(self._vectors, dtype=np.float64).max(initial=0)
        self._k, self._skip_own = k, skip_own

    def search(self, tree: bytes) -> None:
        searcher = KDTreeSearcher(KdTree.from_bytes(tree), self._largest)
        self.best = [
            searcher.improve(
                top_hits,
                vector,
                self._k,
                query_id if self._skip_own else None,
                threshold,
            )
            for top_hits, vector, query_id, threshold in zip(
                self.best, self._vectors, self.ids, self._bars
            )
        ]


def _with_pruning_thresholds(
    queries: DataFrame, tree: bytes, k: int, skip_own: bool
) -> DataFrame:
    """Add `bar`, the score and id of each query's kth hit in `tree`; null if it has fewer hits."""

    def compute_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _QueryBlock(pa.table(batch), k, skip_own)
            block.search(tree)
            thresholds = [
                (-hits[-1][0], hits[-1][1]) if len(hits) == k else None
                for hits in block.best
            ]
            yield batch.set_column(2, "bar", pa.array(thresholds, batch["bar"].type))

    unseeded_queries = queries.withColumn("bar", F.lit(None).cast("array<long>"))
    return unseeded_queries.mapInArrow(compute_thresholds, unseeded_queries.schema)


def _search_trees(
    index: DataFrame, queries: Broadcast, k: int, skip_own: bool
) -> DataFrame:
    """Return at most `k` hits per query from each task, regardless of how many trees it reads."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _QueryBlock(queries.value, k, skip_own)
        for batch in batches:
            for tree in batch["tree"]:
                block.search(tree.as_py())
        rows = [
            (query_id, hit[1], -hit[0])
            for query_id, hits in zip(block.ids, block.best)
            for hit in hits
        ]
        query_ids, vec_ids, scores = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.record_batch(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
        )

    return index.select("tree").mapInArrow(search_partition, HITS_SCHEMA)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    non_null = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return first_per_key(non_null, ["vec_id"], ["vector"])


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the same width."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
