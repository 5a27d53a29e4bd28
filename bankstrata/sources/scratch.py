"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from bankstrata.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder that all executors can access and that is deleted on application exit."""
    return TemporaryFolder(
        spark, _get_shared_scratch_root(spark), f"bankstrata-{label}"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, to truncate its lineage and avoid recomputation.

    Unlike `checkpoint`, this gives the optimizer accurate size statistics and column pruning.
    Reading it in another session, `spark`, enables adaptive query execution for a micro-batch.
    """
    return _materialize_in_scope(df, spark or df.sparkSession, _SCOPE.get())


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate data it materialized."""
    outer_scope = _SCOPE.get()
    with scratch_scope():
        df = compute()
        return _materialize_in_scope(df, df.sparkSession, outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this block when the block exits, not on application exit."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def _materialize_in_scope(
    df: DataFrame, spark: SparkSession, scope: ExitStack | None
) -> DataFrame:
    folder = create_scratch_folder(spark, "rows")
    if scope:
        scope.callback(folder.discard)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="bankstrata-")
