"""Incremental exact deduplication of a corpus against a persistent digest index."""

from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.text import null_to_empty
from bankstrata.llm.selection import select_retained_documents
from bankstrata.operators.joins import join_lookup
from bankstrata.sources.files import Folder
from bankstrata.sources.scratch import materialize

BUCKET_COUNT_FILE = "_buckets"


class DigestIndex:
    """An index from the SHA-256 `digest` of each text seen so far to its retained row's `keep_id`.

    The index is a Parquet table at `path`, bucketed and sorted by digest so that joining a batch
    does not shuffle the index. Any session can reopen it, but batches must be added one at a time.
    `buckets` applies only at creation and defaults to `spark.sql.shuffle.partitions`.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.exists(BUCKET_COUNT_FILE):
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            folder.create_text(BUCKET_COUNT_FILE, str(num_buckets))
        self.buckets = int(folder.read_text(BUCKET_COUNT_FILE))
        self._spark = spark
        self._table = f"digest_index_{sha256(folder.path.encode()).hexdigest()[:16]}"
        location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti join."""
        return digests.join(self.read().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests and return a deduplication decision for each row.

        Texts are compared after ASCII lowercasing, with null treated as empty. A row from an
        earlier batch takes precedence; otherwise the largest `doc_id` is kept (nulls rank lowest).
        Returns `doc_id`, `keep_id`, `group_size` (matching rows in this batch), `kept` and `digest`
        for each input row. Identical rows get the same decision.

        This is idempotent: re-adding a batch, even after a partial failure, appends only missing
        digests and returns the same decisions. An empty batch is a no-op.
        """
        digests = materialize(
            docs.select(F.col("doc_id").cast("long"), _text_digest().alias("digest"))
        )
        groups = materialize(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )
        )
        batch_entries = groups.select("digest", "keep_id").repartition(
            self.buckets, "digest"
        )
        self.unseen(batch_entries).write.insertInto(self._table)
        keep_id_lookup = groups.drop("keep_id").join(
            self.read().hint("merge"), "digest"
        )
        return join_lookup(digests, keep_id_lookup, ["digest"]).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Index a batch and return its retained rows unchanged. Identical rows are returned once."""
    return select_retained_documents(docs, index.add(docs))


def _text_digest() -> Column:
    lowercase_text = F.translate(
        null_to_empty("text"), ascii_uppercase, ascii_lowercase
    )
    return F.unhex(F.sha2(lowercase_text, 256))
