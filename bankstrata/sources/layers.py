"""Silver and dimension tables that use commit metadata to avoid full table scans."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.times import as_utc, from_iso_string, instant, to_iso_string
from bankstrata.sources.table import EMPTY_METADATA, CommitMetadata, Table, Write

DAY_NUMBER_SQL = "year * 10000L + month * 100 + day"


class SilverTable(Table):
    """A feed's validated rows, partitioned by ingestion date and tagged with their load's run time.

    The commit metadata maps the earliest date partition written by each load to the latest run
    time among the loads starting at that partition.
    """

    MEASURES = (
        f"min({DAY_NUMBER_SQL}) AS first_day",
        "max(processed_timestamp) AS run_time",
    )

    def loaded_after(self, watermark: datetime | None) -> DataFrame:
        """Return rows loaded strictly after `watermark`, pruning partitions where possible."""
        if watermark is None:
            return self.read()
        is_new = F.col("processed_timestamp") > instant(watermark)
        loads = self._loads()
        # Rows that predate the first commit metadata may be in any partition.
        if not loads or min(loads.values()) > watermark:
            return self.read(is_new)
        first_day = min(
            (day for day, run_time in loads.items() if run_time > watermark),
            default=None,
        )
        return self.read(is_new & (F.expr(DAY_NUMBER_SQL) >= F.lit(first_day)))

    def ingested_from(self, start_time: datetime) -> DataFrame:
        """Return rows ingested at or after `start_time`, pruning earlier date partitions."""
        # A one-day margin allows for partitions dated in local time.
        first_day = as_utc(start_time) - timedelta(days=1)
        partition_filter = F.expr(
            f"({DAY_NUMBER_SQL} < {first_day:%Y%m%d}) IS NOT TRUE"
        )
        return self.read(
            partition_filter & (F.col("ingestion_time") >= instant(start_time))
        )

    def require_new(self, run_time: datetime) -> None:
        """Raise unless `run_time` is after the last load, or readers' watermarks could skip rows."""
        last_run_time = max(self._loads().values(), default=datetime.min)
        if as_utc(run_time) <= last_run_time:
            raise ValueError(
                f"The run time {run_time} is not after the last load, of {last_run_time}"
            )

    def _loads(self) -> dict[int, datetime]:
        return {
            int(day): from_iso_string(run_time)
            for day, run_time in self.notes().get("loads", {}).items()
        }

    def _standing_notes(self, write: Write) -> CommitMetadata:
        if not write.rows:
            return EMPTY_METADATA
        loads = self._loads()
        day = write.figures["first_day"]
        loads[day] = max(loads.get(day, datetime.min), write.figures["run_time"])
        return {
            "loads": {day: to_iso_string(run_time) for day, run_time in loads.items()}
        }


class DimensionTable(Table):
    """The SCD2 customer dimension. Commit metadata tracks the highest surrogate key ever stored."""

    MEASURES = ("max(customer_sk) AS last_key",)

    def next_key(self) -> int:
        last_key = self.notes().get("last_key")
        if last_key is None:
            last_key = self.read().agg(F.max("customer_sk")).first()[0] or 0
        return last_key + 1

    def _standing_notes(self, write: Write) -> CommitMetadata:
        if not write.rows:
            return EMPTY_METADATA
        max_written_key = write.figures["last_key"]
        return {
            "last_key": max(
                max_written_key, self.notes().get("last_key", max_written_key)
            )
        }
