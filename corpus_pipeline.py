"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus folder. All stages
except the last return the same columns as `documents`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.llm.bpe import Vocabulary
from bankstrata.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from bankstrata.llm.near_duplicates import drop_near_duplicates
from bankstrata.llm.packing import tokenize_and_chunk, pack
from bankstrata.llm.quality import drop_low_quality
from bankstrata.llm.queries import quality_model, read_table
from bankstrata.llm.secret_scan import redact_secrets
from bankstrata.sources.scratch import materialize_result, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, create_scratch_folder(spark, "digests").path)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document and adjust `n_chars` by the change in text length."""
    n_chars = F.col("n_chars")
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = redact_secrets(docs.withColumn("n_chars", n_chars - text_length))
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids, their checksum and its position in a 2048-token sequence."""
    return pack(tokenize_and_chunk(docs, Vocabulary())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
    return docs
