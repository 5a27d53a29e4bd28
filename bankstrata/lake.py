"""Data lake layout: table definitions and their locations under a base path."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata import schemas
from bankstrata.control import ControlStore
from bankstrata.feeds import FEEDS, Feed
from bankstrata.functions.times import instant
from bankstrata.sources.files import Folder
from bankstrata.sources.layers import DimensionTable, SilverTable
from bankstrata.sources.literals import create_empty_df
from bankstrata.sources.table import Table

# Tables that can be seeded from external data.
SEEDABLE_TABLES = {
    *(f"{layer}_{feed.name}" for layer in ("bronze", "silver") for feed in FEEDS),
    "customer_dim",
    "job_watermarks",
}


class Lake:
    """A data lake under `base_path`, on any file system accessible to the session.

    `starting_rows` maps table names such as `bronze_customers` or `customer_dim` to external
    Parquet seed data, which is never modified. Bronze reads union the seed data with the lake's own
    folder. Other tables are copy-on-write: they read the seed data until their first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        starting_rows: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.base_path = base_path.rstrip("/")
        self.starting_rows = seed_paths = dict(starting_rows or {})
        if unknown_tables := seed_paths.keys() - SEEDABLE_TABLES:
            raise ValueError(
                f"{sorted(unknown_tables)} are not among {sorted(SEEDABLE_TABLES)}"
            )
        self.control = ControlStore(
            spark, self.path("control"), seed_paths.get("job_watermarks")
        )
        self.silver_tables = {
            feed.name: SilverTable(
                spark,
                self.path(f"silver/{feed.name}"),
                feed.silver,
                schemas.DATE_PARTITION_COLUMNS,
                rebalance=True,
                measures=SilverTable.MEASURES,
                starting_rows=seed_paths.get(f"silver_{feed.name}"),
                # Random ids make up much of silver, and Snappy cannot compress them.
                compression="zstd",
            )
            for feed in FEEDS
        }
        self.staging = self.table(
            "warehouse/customer_updates", schemas.STAGED_CUSTOMER_SCHEMA
        )
        self.changes = self.table(
            "warehouse/customer_changes", schemas.STAGED_CUSTOMER_SCHEMA
        )
        # A merge rewrites the current-version partition; the closed-version one is append-only.
        self.dimension = DimensionTable(
            spark,
            self.path("warehouse/customer_dim"),
            schemas.DIMENSION_SCHEMA,
            ["is_current"],
            measures=DimensionTable.MEASURES,
            starting_rows=seed_paths.get("customer_dim"),
        )
        self.labels = self.table("reviews/fraud_labels", schemas.FRAUD_LABEL_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.base_path}/{name}"

    def checkpoint(self, stream: str) -> str:
        return self.path(f"checkpoints/{stream}")

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        **table_options,
    ) -> Table:
        """Return the named table, forwarding `table_options` to `Table`."""
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return Table(
            self.spark, self.path(name), parsed_schema, partition_by, **table_options
        )

    def dated_table(
        self, name: str, schema: StructType | str, time_col: str, *partition_by: str
    ) -> Table:
        """Return a table partitioned by `event_date` (from `time_col`), then by `partition_by`."""
        derived_cols = {"event_date": f"date({time_col})"}
        return self.table(
            name,
            schema,
            [*derived_cols, *partition_by],
            derived=derived_cols,
            rebalance=True,
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the gold table `name` with `df` and read it back."""
        table = self.table(f"gold/{name}", df.schema.toNullable())
        table.replace(df)
        return table.read()

    def topic_archive(self, feed: Feed) -> str:
        """Return the path of the Parquet archive of the feed's raw messages."""
        return self.path(f"topics/{feed.topic}")

    def bronze_path(self, feed: Feed) -> str:
        return self.path(f"bronze/{feed.name}")

    def bronze(self, feed: Feed, after: datetime | None = None) -> DataFrame:
        """Read bronze rows ingested strictly after `after`, from committed micro-batches only."""
        bronze_folder = Folder(self.spark, self.bronze_path(feed))
        folders = [bronze_folder] if bronze_folder.exists() else []
        if seed_path := self.starting_rows.get(f"bronze_{feed.name}"):
            folders.append(Folder(self.spark, seed_path))
        dfs = [self._ingested_after(folder, feed, after) for folder in folders]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self.spark, feed.bronze)
        )

    def silver(self, feed: Feed) -> SilverTable:
        return self.silver_tables[feed.name]

    def _ingested_after(
        self, folder: Folder, feed: Feed, after: datetime | None
    ) -> DataFrame:
        df = self.spark.read.schema(feed.bronze).parquet(folder.path)
        if after is None:
            return df
        incremental_df = df.filter(F.col("ingestion_time") > instant(after))
        if not folder.glob("year=*"):
            return incremental_df
        # Prune older date partitions. The one-day margin allows for partitions dated in local time.
        partition_filter = F.make_date(*schemas.DATE_PARTITION_COLUMNS) >= F.date_sub(
            instant(after), 1
        )
        return _prune_older_files(incremental_df.filter(partition_filter))


def _prune_older_files(df: DataFrame) -> DataFrame:
    """Return the same rows, skipping files older than the oldest file that contains any of them.

    Spark does not use Parquet statistics for TIMESTAMP_NTZ columns, so every load would otherwise
    rescan its whole day. Finding the oldest file with new rows reads only the timestamp column.
    """
    modified_at = F.unix_micros("_metadata.file_modification_time")
    return df.filter(modified_at >= F.lit(df.agg(F.min(modified_at)).first()[0]))
