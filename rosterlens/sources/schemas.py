"""Parse JSON schema definitions and validate DataFrames against job requirements."""

import json
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rosterlens.sources import storage

log = logging.getLogger(__name__)

# Type names supported in schema definitions.
DECLARED_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "INT64": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampType(),
}


def parse_schema(schema_json: str | bytes) -> StructType:
    """Parse a schema from a JSON list of fields with ``name``, ``type`` and ``mode`` (NULLABLE or REQUIRED).

    A field may also specify its source file ``header``; see :func:`get_header_mapping`.
    """
    schema = StructType()
    for field in json.loads(schema_json):
        type_name = field["type"].upper()
        mode = field.get("mode", "NULLABLE").upper()
        if type_name not in DECLARED_TYPES or mode not in ("NULLABLE", "REQUIRED"):
            raise ValueError(
                f"field {field['name']!r}: {mode} {type_name} is not supported"
            )
        if field["name"] in schema.names:
            raise ValueError(f"field {field['name']!r} is declared twice")
        metadata = {"header": field["header"]} if "header" in field else None
        schema.add(
            field["name"],
            DECLARED_TYPES[type_name],
            nullable=mode == "NULLABLE",
            metadata=metadata,
        )
    return schema


def get_header_mapping(schema: StructType) -> dict[str, str]:
    """Return a mapping from file header to column name for fields that declare a header."""
    return {
        field.metadata["header"]: field.name
        for field in schema
        if "header" in field.metadata
    }


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Read a schema from a JSON file."""
    with storage.open_file(storage.qualify_path(spark, path)) as stream:
        return parse_schema(stream.read())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{description} lacks the columns {', '.join(missing_columns)}"
        )


def validate_completeness(df: DataFrame, schema: StructType, description: str) -> None:
    """Raise if a required column contains nulls. Warn on all-null columns, which may indicate a misspelled header."""
    row_count, *non_null_counts = df.agg(count("*"), *map(count, schema.names)).first()
    for field, non_null_count in zip(schema, non_null_counts):
        if non_null_count < row_count and not field.nullable:
            raise ValueError(
                f"{description}: the required column {field.name} is empty in {row_count - non_null_count} rows"
            )
        if row_count and not non_null_count:
            log.warning(
                "%s: no row has a value for %s; check its header and type",
                description,
                field.name,
            )
