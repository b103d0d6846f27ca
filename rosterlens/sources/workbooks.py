"""Read and write folders of Excel workbooks. Spark assigns rows to workbooks; tasks serialize and parse them."""

import hashlib
import io
import math
import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    inline_outer,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, DateType, StructType

from rosterlens.functions.parsing import parse_as
from rosterlens.operators.positions import number_rows
from rosterlens.sources import sheet_xml, storage
from rosterlens.sources.folders import create_listing_df, publishing, task_count
from rosterlens.sources.headers import find_column_indices, headers_to_column_names

# Excel's row limit, including the header. It also bounds how much one task reads or writes per workbook.
ROWS_PER_SHEET = 1_048_576
# Date serial numbers for 0001-01-01 and 9999-12-31.
_FIRST_SERIAL, _LAST_SERIAL = -693_593, 2_958_465
# Keep chunks small so they are freed before Python's garbage collector scans them a second time.
_ROWS_PER_CHUNK = 500
# A workbook decompresses to about ten times its file size.
_COMPRESSED_BYTES_PER_TASK = 2 << 20

_CELL_TYPE = pa.struct({"text": pa.string(), "kind": pa.int8()})
_ROW_TYPE = pa.struct({"sheet_row": pa.int32(), "cells": pa.list_(_CELL_TYPE)})
_CHUNK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "header": pa.list_(pa.string()),
        "rows": pa.list_(_ROW_TYPE),
        "error": pa.string(),
    }
)


def read_workbook_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first sheet of each workbook as chunks with ``file_name``, ``header`` (row 1) and data ``rows``.

    Each row has its row number and one cell per header. An unreadable workbook produces one chunk with ``error`` set.
    """
    # Workbooks are not splittable. Assign them round-robin, largest first, to spread large files across tasks.
    files = sorted(
        storage.list_files(spark, folder, ".xlsx"),
        key=attrgetter("size_bytes"),
        reverse=True,
    )
    num_tasks = task_count(spark, files, _COMPRESSED_BYTES_PER_TASK)
    assignments = [
        (file.uri, file.file_name, index % num_tasks)
        for index, file in enumerate(files)
    ]
    files_df = create_listing_df(
        spark, assignments, "uri string, file_name string, task int"
    )
    return files_df.repartitionById(num_tasks, "task").mapInArrow(
        _parse_workbook_batches, from_arrow_schema(_CHUNK_SCHEMA)
    )


def select_cells_by_header(
    chunks_df: DataFrame, header_names: Column, columns: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Explode chunks to one row per sheet row or unreadable workbook, and look up ``columns`` in ``header_names``.

    Returns the exploded DataFrame and the cell column for each requested name.
    """
    cells = {
        f"cell_{index}": expr(f"get(cells, get(positions, {index}))")
        for index in range(len(columns))
    }
    exploded_df = (
        chunks_df.where("error IS NOT NULL OR size(rows) > 0")
        .withColumn("names", header_names)
        .withColumn("positions", find_column_indices("names", columns))
        .select(
            col("file_name").alias("src_file_nm"),
            "error",
            "positions",
            inline_outer("rows"),
        )
    )
    return exploded_df.withColumns(cells), list(map(col, cells))


def scan_workbooks(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the first sheet of each workbook in ``folder``, mapping the headers in row 1 to ``schema``.

    Adds ``src_file_nm``, ``sheet_row`` and ``error``. An unreadable workbook produces a single row with the
    reason in ``error``. Missing cells, error cells and values that cannot be cast to the column type become null.
    """
    df, cells = select_cells_by_header(
        read_workbook_chunks(spark, folder),
        headers_to_column_names("header", renames),
        schema.names,
    )
    typed_columns = (
        cast_cell(cell, field.dataType).alias(field.name)
        for cell, field in zip(cells, schema)
    )
    return df.select(*typed_columns, "src_file_nm", "sheet_row", "error")


def read_workbooks(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read workbooks whose headers match the field names of ``schema``, failing if any is unreadable."""
    scanned_df = scan_workbooks(
        spark, folder, schema, renames={name: name for name in schema.names}
    )
    return require_readable(scanned_df).select(*schema.names)


def require_readable(scanned_df: DataFrame) -> DataFrame:
    """Drop the ``error`` column, raising at execution time if any workbook has an error."""
    return scanned_df.where(
        "if(error IS NULL, true, raise_error(src_file_nm || ': ' || error))"
    ).drop("error")


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, or to null if invalid. Dates come from serial numbers, never from text cells."""
    if not isinstance(data_type, DateType):
        return parse_as(cell["text"], data_type)
    serial = floor(cell["text"].try_cast("double"))
    return when(
        (cell["kind"] != sheet_xml.TEXT) & serial.between(_FIRST_SERIAL, _LAST_SERIAL),
        date_from_unix_date((serial - sheet_xml.UNIX_EPOCH_SERIAL).try_cast("int")),
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            # Storage errors must fail the task so that Spark retries it; only parse errors mark the file unreadable.
            with storage.open_file(file["uri"]) as stream:
                content = stream.read()
            try:
                # Corruption may only surface at the end of a sheet, so parse it fully to avoid partial output.
                chunks = list(_iter_sheet_chunks(file["file_name"], content))
            except sheet_xml.WORKBOOK_READ_ERRORS as error:
                reason = f"not a readable workbook ({type(error).__name__}: {error})"
                chunks = [
                    pa.RecordBatch.from_pylist(
                        [file | {"error": reason}], _CHUNK_SCHEMA
                    )
                ]
            yield from chunks


def _iter_sheet_chunks(file_name: str, content: bytes) -> Iterator[pa.RecordBatch]:
    sheet, header = sheet_xml.read_first_sheet(io.BytesIO(content)), {}
    while chunk := list(islice(sheet, _ROWS_PER_CHUNK)):
        header = next((cells for row_no, cells in chunk if row_no == 1), header)
        rows = [(row_no, cells) for row_no, cells in chunk if row_no > 1]
        nested_rows = pa.ListArray.from_arrays(
            [0, len(rows)], _build_row_array(rows, list(header))
        )
        yield pa.record_batch(
            [[file_name], [[text for text, _ in header.values()]], nested_rows, [None]],
            schema=_CHUNK_SCHEMA,
        )


def _build_row_array(
    rows: Sequence[tuple[int, dict]], columns: Sequence[int]
) -> pa.StructArray:
    """Build a struct array of sheet rows with the given columns.

    Cells are flattened first because Arrow converts flat lists much faster than nested ones.
    """
    flat_cells = [
        cells.get(column, (None, None)) for _, cells in rows for column in columns
    ]
    field_arrays = [
        pa.array([cell[index] for cell in flat_cells], field.type)
        for index, field in enumerate(_CELL_TYPE)
    ]
    offsets = np.arange(len(rows) + 1) * len(columns)
    cells = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(field_arrays, fields=list(_CELL_TYPE))
    )
    return pa.StructArray.from_arrays(
        [pa.array([row_no for row_no, _ in rows], pa.int32()), cells],
        fields=list(_ROW_TYPE),
    )


def write_workbooks(
    rows: DataFrame,
    folder: str,
    by: str | None = None,
    order: Sequence[Column | str] = (),
    rows_per_sheet: int = ROWS_PER_SHEET,
    total: int | None = None,
) -> int:
    """Publish ``rows`` as workbooks in ``folder`` and return the number of data rows written.

    Each value of ``by``, including null, gets separate workbooks. Each group is sorted by ``order`` and
    split at the sheet's row limit. Workbooks are written independently, so a large group is spread
    across many tasks. ``rows`` is scanned twice unless its row count is passed as ``total``.
    """
    spark = rows.sparkSession
    columns = rows.columns
    max_data_rows = rows_per_sheet - 1
    group_keys = [by] if by else []
    total = rows.count() if total is None else total
    if total > max_data_rows:
        # Use a hash as a tiebreaker so that rows with equal sort keys can be split across tasks.
        hashed_df = rows.withColumn("_hash", xxhash64(*columns))
        rows = number_rows(
            hashed_df, "_place", order=[*order, "_hash"], by=group_keys, start=0
        )
    rows = rows.withColumn(
        "_number",
        expr(f"_place DIV {max_data_rows} + 1" if total > max_data_rows else "1"),
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism if by else 1,
        math.ceil(total / max_data_rows),
    )
    # Assign a group's workbooks to consecutive partitions so that no two of them share a task.
    partition_id = pmod(
        F.hash(lit(0), *group_keys).cast("bigint") + col("_number"), lit(num_tasks)
    ).cast("int")

    with publishing(spark, folder, ".xlsx") as staging_dir:
        prefix = f"{staging_dir}/{posixpath.basename(folder.rstrip('/'))}"
        if total == 0:
            if not by:
                with storage.create_file(
                    _workbook_uri(prefix, "1", grouped=False)
                ) as stream:
                    sheet_xml.write_sheet(stream, columns, [])
            return 0
        row_counts_df = (
            rows.repartitionById(num_tasks, partition_id)
            .sortWithinPartitions(*group_keys, "_number", *order)
            .select(concat_ws(":", "_number", *group_keys).alias("_workbook"), *columns)
            .mapInArrow(
                partial(_write_workbook_batches, prefix, bool(by)), "data_rows bigint"
            )
        )
        return sum(workbook.data_rows for workbook in row_counts_df.collect())


def _workbook_uri(prefix: str, workbook_key: str, grouped: bool) -> str:
    """Build the URI for a 'number:group' key. The group becomes a path-safe slug plus a hash for uniqueness."""
    number, has_value, value = workbook_key.partition(":")
    if has_value:
        prefix += f"-{re.sub('[^A-Za-z0-9]+', '_', value)[:40]}-{hashlib.sha256(value.encode()).hexdigest()[:16]}"
    elif grouped:
        prefix += "-blank"
    return f"{prefix}-{int(number):05d}.xlsx"


def _write_workbook_batches(
    prefix: str, grouped: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream batches into workbooks. Rows must be sorted by the workbook key in their first column."""
    for (workbook_key, header), runs in groupby(_runs(batches), key=itemgetter(0, 1)):
        with storage.create_file(
            _workbook_uri(prefix, workbook_key, grouped)
        ) as stream:
            rows_written = sheet_xml.write_sheet(
                stream, header, map(itemgetter(2), runs)
            )
        yield pa.record_batch({"data_rows": [rows_written]})


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[str], pa.RecordBatch]]:
    """Split batches where the first column changes, yielding its value, the remaining column names and the rows."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column(0))
        rows = batch.remove_column(0)
        start = 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield value, rows.schema.names, rows.slice(start, end - start)
            start = end
