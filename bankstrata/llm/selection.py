"""Filter documents by id, avoiding a shuffle of their text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.sources.scratch import materialize

# Maximum number of ids to broadcast; about 60 MB as a hash table.
BROADCAST_IDS = 1_000_000


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids` (null-safe). `ids` is evaluated twice."""
    return _join_on_doc_id(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids` (null-safe). `ids` is evaluated twice."""
    return _join_on_doc_id(docs, ids, "left_anti")


def select_retained_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the retained rows of `docs`, given a `doc_id` and `kept` decision for each row.

    A duplicate id, including null, is retained if any of its rows is kept, once per distinct text.
    """
    per_id = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_ids = materialize(per_id.filter("NOT kept OR n > 1"))
    unique_docs = exclude_by_ids(docs, flagged_ids)
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        filter_by_ids(docs, duplicate_ids).dropDuplicates(["doc_id", "text"])
    )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = ids.select(F.col("doc_id").alias("wanted_id"))
    if join_keys.count() <= BROADCAST_IDS:
        join_keys = F.broadcast(join_keys)
    return docs.join(join_keys, docs["doc_id"].eqNullSafe(join_keys["wanted_id"]), how)
