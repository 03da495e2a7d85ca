"""Tables that support upserts and lookups by key without a full scan.

Rows are hash-bucketed on the first key column and sorted by key. Each bucket is one Parquet directory, taken from
the latest version that contains it. Upserts rewrite only the affected buckets (copy-on-write), so reads are plain scans.
"""

import math
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from linkloom.filesystem import escape_glob
from linkloom.operators.joins import skew_aware_join, union_by_name
from linkloom.scratch import (
    COMPACT_CODEC,
    materialize,
    materialize_with_metric,
    new_scratch_path,
    scratch_scope,
)
from linkloom.sinks.versions import SNAPSHOT, Version, Versioned

DEFAULT_NUM_BUCKETS = 8
# When the average bucket exceeds this size, the table is rebucketed to an eighth of this size per bucket.
BUCKET_BYTES = 8 << 30
# Changes are written without a shuffle, one file per task and bucket, unless they affect more buckets than this.
BUCKETS_PER_TASK = 16
# An upsert within both limits (incoming rows, stored bytes) is instead rebalanced to one file per bucket.
# Above the byte limit, rows are located by scanning only the key columns and then filtered by row location.
SMALL_ROWS, SMALL_BYTES = 10_000, 8 << 20

# Each 4 KiB bitmap covers 32,768 rows of one file, so this caps the broadcast at 32 MiB.
_MAX_BROADCAST_BITMAPS = 8192
_CHANGES, _GROWN = "changes", "fold"
_BUCKET_NAME_PATTERN = re.compile(r"_bucket=(\d+)")
# Matches directories written by earlier releases, which may hold only the latest changes to a bucket.
_PARTIAL_BUCKET_PATTERN = re.compile(r"-since-[1-9]\d*$")
# Per-row metadata: the version that wrote the row, and whether it is known to have replaced an existing row.
_METADATA_SCHEMA = "_write bigint, _replaced boolean"


class _BucketPartition(NamedTuple):
    """The partition directory of one bucket in one version."""

    version: Version
    bucket: int
    path: str


class KeyedTable(Versioned):
    """A bucketed table with non-null keys. ``buckets`` applies only to new tables; existing ones keep their count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._fixed_schema = schema and StructType.fromDDL(
            f"{schema}, {_METADATA_SCHEMA}"
        )
        self._first_buckets = buckets
        self._schemas: dict[int, StructType] = {}
        self._listed: dict[Version, list[_BucketPartition]] = {}

    def bucket_count(self) -> int:
        current_versions = self._current()
        return current_versions[-1].buckets if current_versions else self._first_buckets

    def bucket(self, count: int | None = None) -> Column:
        """Return an expression that computes a row's bucket number."""
        return pmod(xxhash64(self.keys[0]), lit(count or self.bucket_count()))

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the buckets that the first key column of ``df`` hashes to."""
        return {bucket for (bucket,) in df.select(self.bucket()).distinct().collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only the given buckets. A missing table reads as empty if its schema was given."""
        return self._scan(buckets).drop("_write", "_replaced")

    def fetch(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows whose first key is in ``lookup_df``, which is evaluated twice. Only matching buckets are read."""
        keys = lookup_df.select(self.keys[0])
        buckets = self.buckets_of(keys)
        if self._size(buckets) <= SMALL_BYTES:
            return skew_aware_join(
                self.read(buckets), keys.distinct(), self.keys[0], "left_semi"
            )
        stored_df = self._scan(buckets)
        return _filter_by_location(
            stored_df, _find_row_locations(stored_df, keys.distinct()), listed=True
        ).drop("_write", "_replaced")

    def get(self, key: str) -> DataFrame:
        """Look up the rows for one string key, reading only the pages of its bucket that can contain it."""
        lookup_df = self.spark.range(1, numPartitions=1).withColumn(
            self.keys[0], lit(key)
        )
        return self.read(list(lookup_df.select(self.bucket()).first())).filter(
            col(self.keys[0]) == key
        )

    def read_with_actions(self) -> DataFrame:
        """Read the table with an ``action`` column for the last write's effect on each row: created, replaced or kept."""
        df, last_write = self._scan(), self._last_write()
        action_expr = f"CASE WHEN _write < {last_write} THEN 'kept' WHEN _replaced THEN 'replaced' ELSE 'created' END"
        return df.selectExpr("* EXCEPT (_write, _replaced)", f"{action_expr} AS action")

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the whole table. Unlike ``upsert``, this allows duplicate keys."""
        version_number = self._next_number()
        self._write(
            _with_write_metadata(df, version_number), version_number, SNAPSHOT, label
        )
        self.grow()

    def upsert(
        self, df: DataFrame, label: str = "", keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys. Each row replaces all stored rows with the same key.

        Other keys are unchanged, a missing table is created, and the operation is idempotent. Pass an already
        materialized DataFrame with exactly the same keys as ``keys`` to avoid a scratch copy of ``df``.
        """
        batch_stats = struct(
            collect_set(self.bucket()).alias("buckets"), F.count("*").alias("rows")
        )
        with scratch_scope(self.spark):
            if keys is None:
                df, (affected_buckets, row_count) = materialize_with_metric(
                    df, batch_stats
                )
                keys = df
            else:
                affected_buckets, row_count = keys.select(batch_stats).first()[0]
            self._merge(
                df,
                keys,
                affected_buckets,
                label,
                is_small=row_count <= SMALL_ROWS
                and self._size(affected_buckets) <= SMALL_BYTES,
            )
        self.grow()

    def rewrite(self, df: DataFrame, buckets: Collection[int], label: str = "") -> None:
        """Upsert rows known to belong to ``buckets``, without a scratch copy. Fails if any row hashes elsewhere.

        The key columns of ``df`` are evaluated one extra time.
        """
        with scratch_scope(self.spark):
            self._merge(df, df, buckets, label, is_small=False)

    def grow(self) -> None:
        """Rebucket the table if its average bucket is too large. Runs after every write except ``rewrite``."""
        capacity_bytes = self.bucket_count() * BUCKET_BYTES
        if self._files.size(self.path) > capacity_bytes:
            if (
                live_bytes := sum(
                    self._files.size(partition.path) for partition in self._folders()
                )
            ) > capacity_bytes:
                self._write(
                    self._scan(),
                    self._next_number(),
                    _GROWN,
                    "",
                    count=math.ceil(8 * live_bytes / BUCKET_BYTES),
                )

    def superseded(self) -> list[str]:
        if not (current_versions := self._current()):
            return []
        live_partitions = set(self._folders())
        last_write = self._last_write()
        # Retain these even without live rows: one identifies the last write, and a snapshot hides all earlier versions.
        marker_versions = {
            version
            for version in current_versions
            if version.number >= last_write or version.kind == SNAPSHOT
        }
        retained_versions = marker_versions | {
            partition.version for partition in live_partitions
        }
        superseded_paths = []
        for version in self._begun():
            if version in retained_versions:
                replaced_paths = (
                    partition.path
                    for partition in self._folders_of(version)
                    if partition not in live_partitions
                )
                superseded_paths += filter(self._files.exists, replaced_paths)
            elif version.number < current_versions[-1].number:
                superseded_paths.append(version.path)
        return superseded_paths

    def _current(self) -> list[Version]:
        current_versions = super()._current()
        if not all(version.buckets for version in current_versions):
            raise ValueError(f"the table at {self.path} is not a keyed one")
        return current_versions

    def _last_write(self) -> int:
        return max(
            version.number for version in self._required() if version.kind != _GROWN
        )

    def _folders_of(self, version: Version) -> list[_BucketPartition]:
        if version not in self._listed:
            self._listed[version] = [
                _BucketPartition(version, int(match[1]), entry.path)
                for entry in self._files.entries(version.path)
                if (match := _BUCKET_NAME_PATTERN.match(entry.name))
            ]
        return self._listed[version]

    def _folders(self) -> list[_BucketPartition]:
        """Return the latest partition of each non-empty bucket."""
        current_versions = self._current()
        versions = (
            version
            for version in current_versions
            if version.buckets == current_versions[-1].buckets
        )
        latest_by_bucket = {
            partition.bucket: partition
            for version in versions
            for partition in self._folders_of(version)
        }
        if any(
            _PARTIAL_BUCKET_PATTERN.search(partition.path)
            for partition in latest_by_bucket.values()
        ):
            raise ValueError(
                f"the table at {self.path} has layered buckets; "
                "call table.replace(table.read()) with the release that wrote it"
            )
        return list(latest_by_bucket.values())

    def _size(self, buckets: Collection[int]) -> int:
        return sum(
            self._files.size(partition.path)
            for partition in self._folders()
            if partition.bucket in buckets
        )

    def _scan(self, buckets: Collection[int] | None = None) -> DataFrame:
        partitions = self._folders()
        paths = (
            escape_glob(partition.path)
            for partition in partitions
            if buckets is None or partition.bucket in buckets
        )
        return self.spark.read.schema(
            self._fixed_schema or self._schema(partitions)
        ).parquet(*paths)

    def _schema(self, partitions: Sequence[_BucketPartition]) -> StructType:
        """Return the schema of the latest write, which includes every column added so far."""
        version_number = self._required()[-1].number
        if version_number not in self._schemas and partitions:
            self._schemas[version_number] = self.spark.read.parquet(
                escape_glob(max(partitions).path)
            ).schema
        keys_ddl = ", ".join(f"`{key}` string" for key in self.keys)
        return self._schemas.get(version_number) or StructType.fromDDL(
            f"{keys_ddl}, {_METADATA_SCHEMA}"
        )

    def _merge(
        self,
        df: DataFrame,
        keys: DataFrame,
        buckets: Collection[int],
        label: str,
        is_small: bool,
    ) -> None:
        version_number = self._next_number()
        # A row outside these buckets would overwrite the entire contents of its own bucket.
        bucket_check = assert_true(
            self.bucket().isin(*buckets), "a row lies outside the buckets to rewrite"
        ).isNull()
        output_df = _with_write_metadata(df, version_number).withColumn(
            "_write", when(bucket_check, col("_write"))
        )
        # Preserve the table's columns even when it is empty, as long as its schema is known.
        if self._folders() or any(
            version.number in self._schemas for version in self._current()[-1:]
        ):
            stored_df = self._scan(buckets)
            if is_small:
                existing_df = stored_df
                unchanged_df = skew_aware_join(
                    stored_df, keys.select(*self.keys), self.keys, "left_anti"
                )
            else:
                existing_df = materialize(
                    _find_row_locations(stored_df, keys.select(*self.keys)),
                    compact=True,
                )
                unchanged_df = _filter_by_location(stored_df, existing_df, listed=False)
            output_df = union_by_name(
                [unchanged_df, self._noting_replaced(output_df, existing_df)]
            )
        self._write(
            output_df,
            version_number,
            _CHANGES,
            label,
            gather=is_small or len(buckets) > BUCKETS_PER_TASK,
        )

    def _noting_replaced(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        existing_keys_df = (
            existing_df.select(*self.keys).distinct().withColumn("_known", lit(True))
        )
        flagged_df = df.join(existing_keys_df, self.keys, "left").withColumn(
            "_replaced", expr("_replaced OR _known IS NOT NULL")
        )
        return flagged_df.selectExpr(*(f"`{name}`" for name in df.columns))

    def _write(
        self,
        df: DataFrame,
        version_number: int,
        kind: str,
        label: str,
        count: int = 0,
        gather: bool = True,
    ) -> None:
        count = count or self.bucket_count()
        bucketed_df = df.withColumn("_bucket", self.bucket(count))
        # Rebalancing writes a small bucket as one file and splits a large or skewed one across tasks.
        output_df = bucketed_df.hint("rebalance", "_bucket") if gather else bucketed_df
        writer = (
            output_df.sortWithinPartitions("_bucket", *self.keys)
            .write.format("parquet")
            .partitionBy("_bucket")
        )
        self._save(
            writer.option("compression", COMPACT_CODEC),
            version_number,
            f"{kind}{count}",
            label,
        )
        self._schemas[version_number] = df.schema


class _LazyCopy(KeyedTable):
    """A keyed copy written on the second ``fetch``. The first filters the source DataFrame, which is cheaper."""

    def __init__(self, df: DataFrame, path: str, key: str):
        super().__init__(df.sparkSession, path, [key])
        self._rows = df
        self._fetched = False

    def fetch(self, lookup_df: DataFrame) -> DataFrame:
        if not self._fetched:
            self._fetched = True
            return skew_aware_join(
                self._rows,
                lookup_df.select(*self.keys).distinct(),
                self.keys,
                "left_semi",
            )
        if not self.exists():
            self.replace(self._rows)
        return super().fetch(lookup_df)


def create_keyed_copy(df: DataFrame, key: str, deferred: bool = False) -> KeyedTable:
    """Copy ``df`` to a scratch keyed table, for jobs that repeatedly look up a few keys.

    A ``deferred`` copy supports only ``fetch`` and isn't written until the second call. Use it for static data
    that takes no more than a scan to compute.
    """
    path = new_scratch_path(df.sparkSession, "keyed")
    if deferred:
        return _LazyCopy(df, path, key)
    table = KeyedTable(df.sparkSession, path, [key])
    table.replace(df)
    return table


def _with_row_locations(stored_df: DataFrame) -> DataFrame:
    """Add each scanned row's location: its file, its row range within the file, and its bit in that range's bitmap."""
    metadata = stored_df.metadataColumn("_metadata")
    row_number = metadata["row_index"] + 1
    return stored_df.withColumns(
        {
            "_file": metadata["file_path"],
            "_part": bitmap_bucket_number(row_number),
            "_bit": bitmap_bit_position(row_number),
        }
    )


def _find_row_locations(stored_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the keys and locations of the stored rows that match ``keys``. No other column is read."""
    return skew_aware_join(
        _with_row_locations(stored_df).select(*keys.columns, "_file", "_part", "_bit"),
        keys,
        keys.columns,
        "left_semi",
    )


def _filter_by_location(
    stored_df: DataFrame, locations_df: DataFrame, listed: bool
) -> DataFrame:
    """Return the stored rows that are in ``locations_df`` if ``listed`` is true, otherwise those that aren't.

    At one bit per row, the bitmaps can be broadcast even when the keys are too large, which avoids a shuffle.
    """
    aggregated_df = locations_df.groupBy("_file", "_part").agg(
        bitmap_construct_agg("_bit").alias("_map")
    )
    bitmaps_df, bitmap_count = materialize_with_metric(aggregated_df, F.count("*"))
    if bitmap_count <= _MAX_BROADCAST_BITMAPS:
        bitmaps_df = broadcast(bitmaps_df)
    is_bit_set = expr(
        "bit_get(int(conv(hex(substring(_map, _bit DIV 8 + 1, 1)), 16, 10)), _bit % 8) <=> 1"
    )
    joined_df = _with_row_locations(stored_df).join(
        bitmaps_df, ["_file", "_part"], "left"
    )
    return joined_df.filter(is_bit_set == listed).drop("_file", "_part", "_bit", "_map")


def _with_write_metadata(df: DataFrame, version_number: int) -> DataFrame:
    return df.selectExpr("*", f"{version_number}L AS _write", "false AS _replaced")
