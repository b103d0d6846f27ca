"""Block-based reader for CSV files that Spark's CSV source cannot read directly.

HR system reports start with a banner, vary in column order between files and contain newlines
in quoted cells. Tasks in this module only split text into cells; column mapping, validation and
casting are left to Spark expressions.

Large files are split into byte blocks and distributed across tasks. A first pass scans the lines that start in each
block twice: assuming they begin outside a quoted cell, and assuming they begin inside one. Propagating the quote state
across blocks selects the correct scan, which gives the offset of each block's first record. Each block is then parsed
from that offset to the next block's first record, so every byte is parsed once. Its record count must match the scan.
"""

import csv
import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, max_by, when
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlens.sources import storage
from rosterlens.sources.csv_text import Lines, MalformedCsvError
from rosterlens.sources.folders import files_to_df, task_count
from rosterlens.sources.storage import StoredFile

BLOCK_BYTES = 2 << 20
_MAX_FIELD_SIZE = 2**31 - 1

_BLOCK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "block_no": pa.int64(),
        "header": pa.list_(pa.string()),
        "records_before": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
        "error": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"ends_quoted": pa.bool_(), "record_count": pa.int64(), "start": pa.int64()}
)
_SCAN_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "file_name": pa.string(),
        "block_no": pa.int64(),
        "outside": _SCAN_RESULT_TYPE,
        "inside": _SCAN_RESULT_TYPE,
    }
)


def read_csv_blocks(
    spark: SparkSession,
    files: Sequence[StoredFile],
    banner_lines: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read UTF-8 CSV files into a DataFrame with one row per block and at least one row per file.

    ``header`` is the file's first record after the banner, or empty if there is none. ``records`` holds
    the block's records as string arrays, excluding blank lines, and ``records_before`` counts the records
    in the file's preceding blocks. A block that fails to parse (e.g. due to an unclosed quote) has no
    records, and ``error`` gives the reason. Block size affects neither the records nor the errors.
    """
    small_files_df = files_to_df(
        spark, [file for file in files if file.size_bytes <= block_bytes]
    )
    blocks_df = small_files_df.selectExpr(
        "uri", "file_name", "0L AS block_no", "0L AS records_before", "0L AS start"
    )
    if large_files := [file for file in files if file.size_bytes > block_bytes]:
        splits_df = files_to_df(spark, large_files).selectExpr(
            "uri",
            "file_name",
            f"explode(sequence(0L, (size_bytes - 1) DIV {block_bytes})) AS block_no",
        )
        scan = partial(_scan_block, banner_lines=banner_lines, block_bytes=block_bytes)
        scanned_df = _map_blocks(
            splits_df.repartition(task_count(spark, large_files)), scan, _SCAN_SCHEMA
        )
        blocks_df = blocks_df.unionByName(
            _resolve_block_offsets(scanned_df), allowMissingColumns=True
        )
    parse = partial(_parse_block, banner_lines=banner_lines)
    return _map_blocks(
        blocks_df.repartition(task_count(spark, files)), parse, _BLOCK_SCHEMA
    )


def _resolve_block_offsets(scanned_df: DataFrame) -> DataFrame:
    """Compute each block's ``start`` and ``stop`` byte offsets, ``record_count`` and ``records_before``."""
    file_window = Window.partitionBy("uri")
    preceding_window, following_window = (
        file_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in ("block_no", desc("block_no"))
    )
    # A block preserves or toggles the quote state, unless both scans end in the same state, which resets it.
    toggle_count = coalesce(
        F.sum(col("outside.ends_quoted").cast("int")).over(preceding_window), lit(0)
    )
    toggles_at_reset = coalesce(
        F.max(expr("if(outside.ends_quoted = inside.ends_quoted, flips, 0)")).over(
            preceding_window
        ),
        lit(0),
    )
    scan_result = when(
        (col("flips") - toggles_at_reset) % 2 == 1, col("inside")
    ).otherwise(col("outside"))
    return (
        scanned_df.withColumn("flips", toggle_count)
        .withColumn("findings", scan_result)
        .select(
            "uri",
            "file_name",
            "block_no",
            "findings.start",
            "findings.record_count",
            F.min("findings.start").over(following_window).alias("stop"),
            coalesce(
                F.sum("findings.record_count").over(preceding_window), lit(0)
            ).alias("records_before"),
            max_by("findings.ends_quoted", "block_no")
            .over(file_window)
            .alias("is_unclosed"),
        )
    )


def _map_blocks(
    blocks_df: DataFrame,
    read_block: Callable[[io.BufferedReader, dict], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Merge the output of ``read_block`` (Python values or single-element Arrow arrays) into each block's row."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_MAX_FIELD_SIZE)
        for block in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(
                storage.open_file(block["uri"]), buffer_size=1 << 16
            ) as stream:
                values = map((block | read_block(stream, block)).get, schema.names)
            columns = [
                value if isinstance(value, pa.Array) else [value] for value in values
            ]
            yield pa.record_batch(columns, schema=schema)

    return blocks_df.mapInArrow(read_partition, from_arrow_schema(schema))


def _scan_block(
    stream: io.BufferedReader, block: dict, banner_lines: int, block_bytes: int
) -> dict:
    block_start = block["block_no"] * block_bytes
    block_end = (block["block_no"] + 1) * block_bytes
    try:
        _read_header(stream, banner_lines)
    except (csv.Error, UnicodeDecodeError):
        # The parse pass will hit the same error and report it.
        block_end = 0
    if stream.tell() < block_start:
        stream.seek(block_start - 1)
        stream.readline(block_bytes + 1)
    offset = stream.tell()
    text = (
        stream.read(block_end - 1 - offset) + stream.readline()
        if offset < block_end
        else b""
    )

    def scan_lines(lines: Lines) -> dict:
        record_offsets = lines.record_starts() + offset
        return {
            "ends_quoted": lines.ends_quoted,
            "record_count": len(record_offsets),
            "start": next(iter(record_offsets), None),
        }

    return {
        "outside": scan_lines(Lines(text)),
        "inside": scan_lines(Lines(text, starts_quoted=True)),
    }


def _parse_block(stream: io.BufferedReader, block: dict, banner_lines: int) -> dict:
    header, text = [], b""
    try:
        header = _read_header(stream, banner_lines)
        if block.get("is_unclosed"):
            raise MalformedCsvError
        if block["start"] is not None:
            start = stream.seek(max(block["start"], stream.tell()))
            text = stream.read(block["stop"] - start if block.get("stop") else -1)
        records = Lines(text).records()
        text.decode()
        if block.get("record_count") not in (None, len(records)):
            raise MalformedCsvError
    except UnicodeDecodeError:
        return {"header": header, "records": [], "error": "the text is not UTF-8"}
    except (csv.Error, MalformedCsvError):
        return {
            "header": header,
            "records": [],
            "error": "the text is not well-formed CSV",
        }
    return {
        "header": header,
        "records": pa.ListArray.from_arrays([0, len(records)], records),
    }


def _read_header(stream: io.BufferedReader, banner_lines: int) -> list[str]:
    """Read the first record after the banner, leaving the stream positioned at the next line."""
    if stream.peek(3).startswith(b"\xef\xbb\xbf"):
        stream.read(3)
    for _ in range(banner_lines):
        stream.readline()
    start = stream.tell()
    header = next(
        filter(None, csv.reader(map(bytes.decode, iter(stream.readline, b"")))), []
    )
    length = stream.tell() - stream.seek(start)
    if Lines(stream.read(length)).ends_quoted:
        raise csv.Error("a quoted header is never closed")
    return header
