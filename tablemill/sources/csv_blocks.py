"""Split CSV files of any size into records, supporting mixed line endings and multiline values.

Spark's CSV reader reads a file with quoted line breaks in a single task and assumes one line ending throughout. Here a
record ends at any LF or CR preceded by an even number of quotes in its file. Small files are passed to tasks whole.
Large files are split into blocks: a first pass counts each block's quotes, a window sum determines whether each block
starts inside a quoted value, and then all blocks are read in parallel. A record belongs to the block that contains the
preceding line ending. Files are only opened in tasks.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.scratch import checkpoint_to_scratch
from tablemill.sources.filesystem import resolve_task_file_system
from tablemill.sources.text import BYTE_ORDER_MARK, relative_file_path

BLOCK_BYTES_SETTING = "spark.tablemill.csvBlockBytes"
_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_TASK = 32
_READ_BYTES, _OVERRUN_BYTES = 2 << 20, 64 << 10
# Cap the record size, since an unclosed quote would turn the rest of a file into one record.
MAX_RECORD_BYTES = 128 << 20

# Arrow codec by file extension. Extensions mapped to None use a framing that only Hadoop can read.
_CODECS = {
    "gz": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "deflate": None,
    "lz4": None,
    "snappy": None,
}
_FILE_COLUMNS = ("path", "modificationTime", "length", "content")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into one row per raw ``record``, with its ``is_header`` flag and ``origin``.

    The origin holds the ``file_name`` and any ``name=value`` partition values. Empty lines and a leading byte order
    mark are skipped. A record larger than ``MAX_RECORD_BYTES`` is null. A compressed file is read by a single task.
    """
    block = max(
        int(spark.conf.get(BLOCK_BYTES_SETTING, str(_BLOCK_BYTES))),
        len(BYTE_ORDER_MARK.encode()),
    )
    listing = spark.read.load(path, "binaryFile")
    origin = F.struct(
        relative_file_path(spark, path), *listing.drop(*_FILE_COLUMNS).columns
    )
    files = listing.select("*", "_metadata.file_path").withColumn("origin", origin)

    splits = files.filter(F.col("length") <= block).select(
        "origin", "file_path", "content"
    )
    large_files = files.filter(F.col("length") > block).select(
        "origin", "file_path", "length"
    )
    if total_bytes := large_files.select(F.sum("length")).first()[0]:
        num_blocks = math.ceil(total_bytes / block)
        num_tasks = max(
            num_blocks // _BLOCKS_PER_TASK,
            min(num_blocks, spark.sparkContext.defaultParallelism),
        )
        splits = splits.unionByName(
            _plan_blocks(large_files, block, num_tasks), allowMissingColumns=True
        )
    records = splits.mapInArrow(
        _read_split_records,
        f"{splits.select('origin').schema.toDDL()}, is_header boolean, record binary",
    )
    return records.withColumn("record", F.col("record").cast("string"))


def _plan_blocks(files: DataFrame, block: int, num_tasks: int) -> DataFrame:
    """Return one row per block, with its ``start``, ``size`` and initial parser state (``quotes_before``, ``after_text``)."""
    is_compressed = F.substring_index("file_path", ".", -1).isin(*_CODECS)
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block)))
    blocks = (
        files.filter(~is_compressed)
        .withColumn("start", starts)
        .withColumn("size", F.lit(block))
    )
    counts = F.arrow_udf(_count_quotes, "quotes long, has_text boolean")(
        "file_path", "start", "size"
    )
    counted_blocks = blocks.repartition(num_tasks, "file_path", "start").withColumn(
        "counts", counts
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state_cols = {
        "quotes_before": F.sum("counts.quotes").over(preceding_window),
        "after_text": F.max("counts.has_text").over(preceding_window),
    }
    splits = counted_blocks.withColumns(state_cols).unionByName(
        files.filter(is_compressed), allowMissingColumns=True
    )
    return checkpoint_to_scratch(
        splits.drop("counts", "length").repartition(num_tasks, "file_path", "start")
    )


def _count_quotes(uris: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    def scan_block(uri: str, start: int, size: int) -> dict:
        fs, path = resolve_task_file_system(uri)
        with fs.open_input_file(path) as stream:
            content = stream.read_at(size, start).removeprefix(
                b"" if start else BYTE_ORDER_MARK.encode()
            )
        return {"quotes": content.count(b'"'), "has_text": bool(content.strip(b"\r\n"))}

    block_stats = map(
        scan_block, uris.to_pylist(), starts.to_pylist(), sizes.to_pylist()
    )
    return pa.array(
        block_stats, pa.struct({"quotes": pa.int64(), "has_text": pa.bool_()})
    )


class _FileSplit(NamedTuple):
    """An input split: either a whole file, optionally with preloaded content, or one block of a file."""

    file_path: str
    content: bytes | None = None
    start: int = 0
    size: float = math.inf
    quotes_before: int = 0
    after_text: bool = False

    def open(self) -> pa.NativeFile:
        """Open a byte stream at the split's start offset, decompressing it if needed."""
        if self.content is None:
            fs, path = resolve_task_file_system(self.file_path)
            stream = fs.open_input_file(path)
            stream.seek(self.start)
        else:
            stream = pa.BufferReader(self.content)
        if (extension := self.file_path.rpartition(".")[2]) not in _CODECS:
            return stream
        if not _CODECS[extension]:
            raise ValueError(
                f"Only Spark's own reader can open {self.file_path}; name the line_end to use it"
            )
        return pa.CompressedInputStream(stream, _CODECS[extension])


def _read_split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, origin in enumerate(batch["origin"]):
            (fields,) = batch.drop_columns("origin").slice(row_index, 1).to_pylist()
            part = _FileSplit(
                **{name: value for name, value in fields.items() if value is not None}
            )
            # Skip the bytes before a block's first line ending, which belong to the previous block's last record.
            header_pending = not part.after_text
            skip_lines = 1 if part.start else 0
            for lines in _read_split_lines(part):
                non_empty = np.flatnonzero(pc.binary_length(lines).fill_null(1))
                is_header = (non_empty == non_empty[:1]) & header_pending
                if len(records := lines.take(non_empty[non_empty >= skip_lines])):
                    columns = [
                        pa.repeat(origin, len(records)),
                        pa.array(is_header[non_empty >= skip_lines]),
                        records,
                    ]
                    yield pa.record_batch(columns, ["origin", "is_header", "record"])
                header_pending = header_pending and not len(non_empty)
                skip_lines = 0


def _read_split_lines(part: _FileSplit) -> Iterator[pa.Array]:
    """Yield arrays of lines delimited by unquoted line endings, from the split's start to the first one past its end."""
    buffer = bytearray()
    bytes_remaining = part.size
    quote_count = part.quotes_before
    owns_line = not part.start
    bom = b"" if part.start else BYTE_ORDER_MARK.encode()
    with part.open() as stream:
        while (bytes_remaining > 0 or owns_line) and (
            chunk := stream.read(
                min(bytes_remaining, _READ_BYTES)
                if bytes_remaining > 0
                else _OVERRUN_BYTES
            )
        ):
            data = np.frombuffer(chunk.removeprefix(bom), np.uint8)
            quote_positions, line_ends = np.flatnonzero(
                data == ord('"')
            ), np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
            line_ends = (
                len(buffer)
                + line_ends[
                    (quote_count + np.searchsorted(quote_positions, line_ends)) % 2 == 0
                ]
            )
            buffer += data.data
            if len(line_ends) and bytes_remaining <= 0:
                buffer = buffer[: line_ends[0]]
                break
            if len(line_ends):
                offsets = np.append(
                    0, np.column_stack([line_ends, line_ends + 1])
                ).astype(np.int32)
                lines_and_delimiters = pa.Array.from_buffers(
                    pa.binary(),
                    2 * len(line_ends),
                    [None, *map(pa.py_buffer, (offsets, buffer))],
                )
                yield lines_and_delimiters[::2]
                buffer, owns_line = buffer[offsets[-1] :], True
            elif len(buffer) > MAX_RECORD_BYTES:
                buffer = None
                break
            bytes_remaining, quote_count, bom = (
                bytes_remaining - len(chunk),
                quote_count + len(quote_positions),
                b"",
            )
    yield pa.array([buffer], pa.binary())
