"""Spark helpers shared by the operators: text column UDFs, result columns and training samples."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from linkloom.llm.arrays import lengths_to_offsets

# Bounds task memory, since processing a batch uses a few dozen times its size.
BATCH_BYTES = 1 << 21


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with '' and invalid UTF-8 bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def split_batches_by_size(
    values: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of roughly ``target_bytes`` bytes, without splitting any value."""
    batch_ids = (
        lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1] // target_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def map_batches(
    column: Column,
    return_type: str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
) -> Column:
    """Run ``func`` once per partition over small batches of a text or binary column that has no nulls."""

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            sub_batch for batch in batches for sub_batch in split_batches_by_size(batch)
        )

    # The UDF is deterministic. The flag only stops the optimizer from copying it into filters and running it twice.
    return arrow_udf(process_partition, return_type).asNondeterministic()(column)


def map_texts(
    text: Column | str, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply ``func`` to small batches of sanitized texts, returning a column of type ``return_type``."""
    return map_batches(
        sanitize_text(text), return_type, lambda batches: map(func, batches)
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_rows(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``result`` structs into columns. Result fields overwrite row fields of the same name.

    Operators nest their input in the ``row`` struct to avoid name collisions with their internal columns.
    """
    row = col("row")
    for name in df.schema["result"].dataType.names:
        row = row.withField(name, col("result")[name])
    return df.select(row.alias("row")).select("row.*")


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    # The name is longer than any existing one to avoid collisions. Columns stay top-level so Spark can prune them.
    temp_col = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``text`` and 0/1 ``label`` for at most ``max_rows`` labelled ids, sampled by id hash.

    Null ids and null labels are dropped. If an id has several labels, the maximum is used. The row limit
    keeps the labels small enough to broadcast, so no text is shuffled.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.select(sanitize_text("text").alias("text"), "label")
