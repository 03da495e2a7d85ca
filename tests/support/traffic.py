"""Helpers for measuring a job's shuffle size in a local Spark session."""

import random
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def generate_incompressible_text(seed: object, length: int) -> str:
    """Generate deterministic random text that resists shuffle compression."""
    return random.Random(str(seed)).randbytes(length // 2).hex()


def measure_shuffle_bytes[Result](
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``job`` and return its result and the size in bytes of the shuffle files it leaves on disk."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    result = job()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return result, total_bytes
