"""Map a file's display headers to column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, coalesce, transform

from rosterlens.functions.text import column_name, recode


def headers_to_column_names(
    headers: Column | str, renames: Mapping[str, str] | None = None
) -> Column:
    """Convert an array of headers to column names using ``renames``, normalizing any unmapped headers."""
    return transform(
        headers,
        lambda header: coalesce(recode(header, renames or {}), column_name(header)),
    )


def find_column_indices(names_column: str, target_columns: Sequence[str]) -> Column:
    """Return the zero-based index of each target column in the array ``names_column``.

    Missing columns have index -1, for which ``get`` returns null.
    """
    positions = array(
        *(array_position(names_column, name) for name in target_columns)
    ).cast("array<int>")
    return transform(positions, lambda position: position - 1)
