"""Incremental reads of the silver transactions that a derived table has not yet processed."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS
from bankstrata.functions.times import from_iso_string, instant, to_iso_string
from bankstrata.lake import Lake
from bankstrata.operators.bloom import prefilter_by_keys
from bankstrata.operators.joins import exclude_known_keys
from bankstrata.sources.layers import SilverTable
from bankstrata.sources.table import CommitMetadata, Table
from bankstrata.transactions import clean_transactions


@dataclass(frozen=True)
class Increment:
    """The transactions loaded into silver after the watermark `after`.

    If `after` is None, this holds all transactions and the derived table needs a full refresh. The
    table stores `position` as commit metadata along with its rows, so refreshes are idempotent.
    """

    transactions: DataFrame
    silver_rows: int
    after: datetime | None
    position: CommitMetadata


def get_pending_loads(
    silver: SilverTable, checkpoint: CommitMetadata, before: datetime | None = None
) -> Increment | None:
    """Return silver rows loaded after `checkpoint` and before `before` (if given), or None.

    Rebuilding silver changes rows that were already processed, so it invalidates every checkpoint.
    None is returned only if the checkpoint is valid and there are no new rows.
    """
    rebuild_count = get_rebuild_count(silver)
    is_checkpoint_valid = checkpoint.get("rebuilds") == rebuild_count
    watermark = (
        from_iso_string(checkpoint["watermark"]) if is_checkpoint_valid else None
    )
    pending_df = silver.loaded_after(watermark)
    if before is not None:
        pending_df = pending_df.filter(F.col("processed_timestamp") < instant(before))
    row_count, new_watermark = pending_df.agg(
        F.count("*"), F.max("processed_timestamp")
    ).first()
    if is_checkpoint_valid and not row_count:
        return None
    return Increment(
        pending_df,
        row_count,
        watermark,
        {"rebuilds": rebuild_count, "watermark": to_iso_string(new_watermark)},
    )


def get_next_increment(
    lake: Lake, checkpoint: CommitMetadata, before: datetime | None = None
) -> Increment | None:
    """Like `get_pending_loads`, but keep only clean transactions not present in an earlier load."""
    silver = lake.silver(TRANSACTIONS)
    increment = get_pending_loads(silver, checkpoint, before)
    if increment is None:
        return None
    transactions_df = clean_transactions(increment.transactions)
    if increment.after is not None:
        processed_df = silver.read().filter(
            F.col("processed_timestamp") <= instant(increment.after)
        )
        candidates_df = prefilter_by_keys(
            processed_df,
            increment.transactions,
            TRANSACTIONS.key,
            increment.silver_rows,
        )
        transactions_df = exclude_known_keys(
            transactions_df, candidates_df, TRANSACTIONS.key
        )
    return replace(increment, transactions=transactions_df)


def get_rebuild_count(table: Table) -> int:
    """Return the table's rebuild count. Each rebuild forces a full refresh of derived tables."""
    return table.notes().get("rebuilds", 0)


def make_rebuild_metadata(table: Table) -> CommitMetadata:
    """Return the commit metadata for a write that rewrites the table's historical data."""
    return {"rebuilds": get_rebuild_count(table) + 1}
