"""Redact weekly reports for sharing: drop the banner and sensitive columns, and normalise the headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    lit,
    localtimestamp,
    replace,
    transform,
    when,
)

from rosterlens.functions.parsing import null_if_missing
from rosterlens.plans.headcount.report_files import AUDIT_COLUMNS, read_report_blocks
from rosterlens.sources.folders import write_files
from rosterlens.sources.storage import StoredFile
from rosterlens.workspace import materialize


def prepare_reports(
    spark: SparkSession, files: Sequence[StoredFile], output_dir: str
) -> DataFrame:
    """Write a redacted CSV copy of each valid report to ``output_dir`` and return one row per report.

    Each row has the copy's ``header``, ``record_count`` and ``missing_cells``, or the rejection ``reason``.
    Values remain strings, missing values are written as empty, and the load timestamp and file name are added.
    Each copy is a folder named after the report, with one file per block, e.g. 'NAME.csv/part-00000.csv'.
    Reports are read twice, once to validate and once to copy, to avoid shuffling their records.
    """
    results = materialize(_validate_blocks(_read_redacted_blocks(spark, files)))
    # Safe to collect: this is a subset of the file names the caller passed in.
    rejected_names = {
        name
        for (name,) in results.filter("reason IS NOT NULL")
        .select("src_file_nm")
        .collect()
    }
    write_files(
        _to_csv_files(
            _read_redacted_blocks(
                spark, [file for file in files if file.file_name not in rejected_names]
            )
        ),
        output_dir,
    )
    return results


def _read_redacted_blocks(
    spark: SparkSession, files: Sequence[StoredFile]
) -> DataFrame:
    """Read report blocks, adding ``columns`` (the output header) and ``kept`` (each record's non-sensitive cells)."""
    positions = expr(
        "array_compact(transform(names, (name, position) -> if(name IS NULL, NULL, position)))"
    )
    redacted_records = transform(
        "records",
        lambda cells: transform(
            "positions", lambda index: null_if_missing(get(cells, index))
        ),
    )
    return (
        read_report_blocks(spark, files)
        .withColumns(
            {
                "positions": positions,
                "columns": concat(array_compact("names"), lit(list(AUDIT_COLUMNS))),
            }
        )
        .withColumn("kept", redacted_records)
    )


def _validate_blocks(blocks: DataFrame) -> DataFrame:
    reason = coalesce(
        "header_fault",
        when(
            expr("size(array_distinct(columns)) < size(columns)"),
            "two columns have the same name",
        ),
        "error",
        when(
            expr("exists(records, cells -> size(cells) != size(header))"),
            "a record has the wrong width",
        ),
    )
    file_stats = blocks.groupBy(
        "file_name", array_join("columns", ",").alias("header")
    ).agg(
        expr("sum(size(records)) AS record_count"),
        expr("sum(size(filter(flatten(kept), cell -> cell IS NULL))) AS missing_cells"),
        F.min(reason).alias("reason"),
    )
    # Null out a rejected report's header: if the banner is too short, that line is an employee record.
    detail_exprs = (
        f"if(reason IS NULL, {name}, NULL) AS {name}"
        for name in ("header", "record_count", "missing_cells")
    )
    return file_stats.selectExpr("file_name AS src_file_nm", *detail_exprs, "reason")


def _to_csv_files(blocks: DataFrame) -> DataFrame:
    audit_values = array(localtimestamp().cast("string"), "file_name")
    lines = transform("kept", lambda cells: _csv_line(concat(cells, audit_values)))
    return blocks.select(
        format_string("%s/part-%05d.csv", "file_name", "block_no").alias("file_path"),
        concat(_csv_line(col("columns")), array_join(lines, "")).alias("content"),
    )


def _csv_line(cells: Column) -> Column:
    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    return concat(array_join(transform(cells, quote_if_needed), ",", ""), lit("\n"))
