"""Queries that run the operators on full tables in a corpus folder of `<table>.parquet` exports.

Large outputs such as token ids are returned as digests, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.llm import bpe, chat, packing, sharding
from bankstrata.llm.exact_duplicates import DigestIndex
from bankstrata.llm.language import identify_languages, train_language_identifier
from bankstrata.llm.near_duplicates import find_near_duplicate_groups
from bankstrata.llm.quality import QualityModel, score_quality, train_quality_model
from bankstrata.llm.search import build_index, quantize, search_top_inner_products
from bankstrata.operators.joins import join_lookup
from bankstrata.sources.scratch import create_scratch_folder

EMBEDDING_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of every 100th embedding, excluding itself."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", EMBEDDING_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search_top_inner_products(build_index(vectors), queries)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, folder, "documents"), bpe.Vocabulary()
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, folder, "documents"), bpe.Vocabulary()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text and return their assignments."""
    path = f"{create_scratch_folder(spark, 'shards').path}/documents"
    sharded = sharding.write_shards(read_table(spark, folder, "documents"), path)
    assignments = sharded.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), "shard"
    )
    return join_lookup(
        assignments, sharding.build_shard_manifest(sharded), ["shard"]
    ).select("doc_id", "n_bytes", "shard", "depth", "shard_docs", "shard_bytes")


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on the folder's labels, holding out a third for testing."""
    return train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~_is_quality_holdout())
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the `held_out` third's labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, quality_model(spark, docs, folder))
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Add the corpus to a new digest index and return each document's deduplication decision."""
    index = DigestIndex(spark, create_scratch_folder(spark, "digests").path)
    decisions = index.add(read_table(spark, folder, "documents"))
    return decisions.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 75% similarity of five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format transcripts, parse them back, and return digests of the turns and the loss text."""
    formatted = F.col("formatted")
    parsed = chat.format_transcripts(turns).withColumns(
        {
            "turns": chat.parse_turns(formatted),
            "loss": chat.extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _is_quality_holdout() -> Column:
    return _is_in_fold(1, of=3)


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
