"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkloom.filesystem import FileSystem, escape_glob

# Compresses IDs and JSON to about half their size under the default codec.
COMPACT_CODEC = "zstd"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*])?")
_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, valid until its scratch scope or the application ends."""
    parent_dir = _scope.get() or _get_app_scratch_dir(spark, get_checkpoint_dir(spark))
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths created in this block on exit. Required for jobs that run indefinitely."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = FileSystem(spark).locate(scope_dir)
        fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    read_session: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike with ``checkpoint``, downstream plans get column pruning and choose join strategies from the actual
    size instead of an estimate. ``compact`` trades a little time for better compression, which suits IDs and text.
    """
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(
        path,
        partitionBy=list(partition_by) or None,
        compression=COMPACT_CODEC if compact else None,
    )
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with an aggregate metric, observed during the write to avoid a second pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    scratch_dir = f"{shared}/linkloom-{uuid.uuid4().hex}"
    fs, hadoop_path = FileSystem(spark).locate(scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir
