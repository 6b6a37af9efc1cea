"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from slatehouse.sources.folders import Folder, OwnedFolder, generate_unique_name


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="slatehouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def get_run_folder(spark: SparkSession) -> Folder:
    """Return this run's folder under the scratch root. It is deleted when the process exits."""
    return _create_run_folder(spark.sparkContext, get_shared_root(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder."""
    return f"{get_run_folder(spark).path}/{generate_unique_name(label + '-')}"


def materialize(rows: DataFrame, *, eager: bool = True) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a checkpoint that survives executor loss.

    With ``eager=False``, the checkpoint is written after the first action, which saves a job.
    """
    get_shared_root(rows.sparkSession)
    return rows.checkpoint(eager)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    Slower to write than ``materialize``, but reads benefit from column pruning and Spark chooses
    broadcast joins based on the actual file sizes.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new scratch folder and delete it when the block exits."""
    folder = OwnedFolder(get_run_folder(spark), prefix="temporary-")
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_parquet``, but delete the files when the block exits."""
    with temporary_folder(rows.sparkSession) as path:
        yield _write_and_read_back(rows, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _create_run_folder(context: SparkContext, root: str) -> OwnedFolder:
    folder = OwnedFolder(
        Folder(SparkSession.active(), root), prefix=f"{context.applicationId}-"
    )
    atexit.register(folder.remove)
    return folder


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
