"""Streaming tables bucketed by customer, so a micro-batch overwrites only affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.lake import Lake
from bankstrata.sources.table import EMPTY_METADATA, CommitMetadata


class CustomerBucketedTable:
    """A table partitioned by `partition_by` and then by `bucket`, a hash of `customer_id`.

    The bucket count is taken from `spark.sql.shuffle.partitions` and fixed on the first write.
    """

    def __init__(self, lake: Lake, name: str, columns: str, *partition_by: str):
        default_bucket_count = int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
        self._count = lake.table(name).notes().get("buckets", default_bucket_count)
        self._bucket = f"pmod(xxhash64(customer_id), {self._count})"
        table_options = {"derived": {"bucket": self._bucket}, "rebalance": True}
        self.table = lake.table(
            name, columns, [*partition_by, "bucket"], **table_options
        )

    def touched_by(self, batch_df: DataFrame) -> Column:
        """Return a partition filter matching the buckets of the customers in the batch."""
        buckets = batch_df.selectExpr(self._bucket).distinct().collect()
        return F.col("bucket").isin([bucket for (bucket,) in buckets])

    def replace_where(
        self,
        partition_filter: Column,
        df: DataFrame,
        metadata: CommitMetadata = EMPTY_METADATA,
    ) -> None:
        self.table.replace_where(
            partition_filter, df, {**metadata, "buckets": self._count}
        )
