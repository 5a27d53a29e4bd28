"""Event replay: encode bronze rows as messages and check incoming rows for already loaded ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.functions.payloads import encode_event
from bankstrata.functions.times import from_iso_string, to_iso_string
from bankstrata.lake import Lake
from bankstrata.operators.bloom import BloomLayout
from bankstrata.sources.table import Table

# Size the Bloom filter to this multiple of its id count, leaving room for later loads.
CAPACITY_HEADROOM_FACTOR = 2


def encode_replay_messages(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Encode bronze rows as JSON in `value`, with key and ingestion time, for replay to a topic."""
    return bronze_df.select(
        *feed.key, "ingestion_time", encode_event(feed.event).alias("value")
    )


@dataclass(frozen=True)
class ReplayBloomFilter:
    """A stored Bloom filter of silver's transaction ids, using about four bytes per id."""

    lake: Lake

    @property
    def table(self) -> Table:
        return self.lake.table("summaries/loaded_transaction_ids")

    def refresh(self) -> None:
        """Add the ids loaded since the last refresh. A full filter is rebuilt at a larger size."""
        silver = self.lake.silver(TRANSACTIONS)
        table = self.table
        metadata = table.notes()
        new_df = silver.loaded_after(from_iso_string(metadata.get("through")))
        new_count, new_watermark = new_df.agg(
            F.count("*"), F.max("processed_timestamp")
        ).first()
        if metadata and not new_count:
            return
        id_count = metadata.get("ids", 0) + new_count
        if metadata and id_count <= metadata["capacity"]:
            layout = BloomLayout(metadata["capacity"])
            blocks_df = layout.build(new_df, TRANSACTIONS.key, base=table.read())
        else:
            layout = BloomLayout(CAPACITY_HEADROOM_FACTOR * id_count)
            blocks_df = layout.build(silver.read(), TRANSACTIONS.key)
        table.replace(
            blocks_df,
            {
                "ids": id_count,
                "capacity": layout.capacity,
                "through": to_iso_string(new_watermark),
            },
        )

    def check(self, incoming_df: DataFrame) -> DataFrame:
        """Return distinct ids with `maybe_loaded`; only flagged ids need an exact silver lookup."""
        table = self.table
        ids_df = incoming_df.select(*TRANSACTIONS.key).dropna().distinct()
        layout = BloomLayout(table.notes()["capacity"])
        return layout.probe(ids_df, TRANSACTIONS.key, table.read(), "maybe_loaded")
