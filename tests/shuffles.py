"""Helpers for inspecting executed plans, shuffle metrics and scratch tables."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Shuffles up to this many bytes are too small for a meaningful skew measurement.
LARGE_SHUFFLE_THRESHOLD = 60_000

# AQE skew join thresholds, scaled down to the size of the test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan as text, without AQE's initial plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def measure_max_partition_share(df: DataFrame) -> float:
    """Execute the DataFrame and return the largest partition's byte share of any large shuffle.

    Shuffles whose skewed partitions were split by AQE are excluded.
    """
    df.collect()
    shares = [0.0]
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AQEShuffleRead" and node.hasSkewedPartition():
            node = node.child()
        elif node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            sizes = list(node.mapStats().get().bytesByPartitionId())
            shares.append(
                max(sizes) / sum(sizes) if sum(sizes) > LARGE_SHUFFLE_THRESHOLD else 0.0
            )
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        children = node.children()
        stack += (children.apply(index) for index in range(children.size()))
    return max(shares)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    total, stack = 0, [plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        children = node.children()
        stack += (children.apply(index) for index in range(children.size()))
    return total


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the scratch tables currently in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("bankstrata-rows-*"))
