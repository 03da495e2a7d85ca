"""Stream the raw bytes of files of any size to Python tasks, from any file system that Spark supports.

Spark's binary source loads a whole file as one value, which takes several times the file's size in task memory and
is limited to 2 GB. The text source streams and does not validate the encoding, so files are read as "lines" and
reassembled. Hadoop's pass-through codec prevents Spark from decompressing or splitting them.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from linkloom.filesystem import escape_glob
from linkloom.llm.arrays import flat_bytes

_LINE_END = b"\r\n"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# Config keys for the file extension that the codec handles. Hadoop's shaded client jars use the second key.
_EXTENSION_KEYS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the file or directory at ``path`` as rows for ``iter_raw_streams``. Don't shuffle or filter the rows.

    Codecs are selected by extension, so each extension gets its own scan. A file without one is read as a single row.
    """
    files = spark.read.format("binaryFile").load(escape_glob(path))
    extension = regexp_extract("_metadata.file_name", r"\.\w+\z", 0)
    extensionless = files.filter(extension == "").selectExpr(
        "_metadata.file_path AS file", "length AS size", "content AS line"
    )
    scans = (
        _scan(spark, path, ext)
        for (ext,) in files.select(extension).distinct().collect()
        if ext
    )
    return reduce(DataFrame.union, scans, extensionless)


def iter_raw_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the URI and byte chunks of each file in a ``read_raw`` partition, without a leading byte-order mark."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
        )
    )
    for (file, size), file_runs in groupby(
        runs, lambda run: (run["file"][0].as_py(), run["size"][0].as_py())
    ):
        yield file, _reassemble_bytes((run["line"] for run in file_runs), size)


def _scan(spark: SparkSession, path: str, extension: str) -> DataFrame:
    options = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        **dict.fromkeys(_EXTENSION_KEYS, extension.lower()),
    }
    reader = spark.read.options(
        **options, lineSep=_LINE_END.decode(), pathGlobFilter=f"*{extension}"
    )
    return reader.text(escape_glob(path)).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size AS size",
        "CAST(value AS binary) AS line",
    )


def _reassemble_bytes(
    line_batches: Iterator[pa.Array], remaining_bytes: int
) -> Iterator[bytes]:
    for batch_index, lines in enumerate(line_batches):
        terminated, _ = flat_bytes(
            pc.binary_join_element_wise(lines.cast(pa.binary()), b"", _LINE_END)
        )
        chunk = (_LINE_END if batch_index else b"") + terminated[
            : -len(_LINE_END)
        ].tobytes()
        remaining_bytes -= len(chunk)
        yield chunk
    # The file size is the only way to tell whether the last line had a terminator.
    if remaining_bytes in (len(_LINE_END), len(_BYTE_ORDER_MARK + _LINE_END)):
        yield _LINE_END
