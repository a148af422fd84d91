"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from routemart.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new scratch directory path under the cluster's checkpoint directory.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    if scope_dir := _scope_dir.get():
        return f"{scope_dir}/{uuid4().hex}"
    return new_app_scratch_dir(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread allocated within the context."""
    with Folder(spark, _checkpoint_dir(spark)).temporary(_generate_dir_name()) as path:
        token = _scope_dir.set(path)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def new_app_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory that lasts until application exit, regardless of scope."""
    return Folder(spark, _checkpoint_dir(spark)).make_temporary(_generate_dir_name())


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to shared storage.

    Unlike a cached DataFrame, the result survives executor loss and gives downstream plans
    accurate size statistics, so Spark can safely decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = f"{new_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _generate_dir_name() -> str:
    return f"routemart-{uuid4().hex}"


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routemart-"))
    return sc.getCheckpointDir()
