"""Storage for intermediate results, kept in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barvault.location import Location, TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """This application's part of the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="barvault-"))
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty shared folder scoped to the enclosing ``scratch_scope``, or otherwise to the application."""
    folder = TemporaryFolder(get_shared_folder(spark), label)
    if (scope := _scope.get()) is not None:
        scope.callback(folder.discard)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch folders created in the block so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame so multiple consumers can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so it is computed once and consumers benefit from column pruning."""
    return (create_scratch_folder(df.sparkSession, "stage") / "rows").write_table(df)
