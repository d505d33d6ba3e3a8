"""Intermediate results, stored in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from trustlake.sources.filesystem import hadoop_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. It is deleted when the scope or the application ends."""
    return f"{_scope.get() or _get_run_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they don't accumulate in a streaming job."""
    folder = new_scratch_path(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, folder_path = hadoop_path(spark, folder)
        fs.delete(folder_path, True)


@cache
def _get_run_folder(spark: SparkSession) -> str:
    fs, folder = hadoop_path(
        spark, f"{_get_checkpoint_folder(spark)}/trustlake-{uuid.uuid4().hex}"
    )
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return folder.toString()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trustlake-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, to truncate its lineage and give Spark its actual size."""
    folder = new_scratch_path(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )
