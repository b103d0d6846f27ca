"""Column expressions for strings and coded values."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    create_map,
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    trim,
    try_element_at,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse runs of ASCII whitespace to a single space and trim it."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def strip_token(text: Column | str, token: str) -> Column:
    """Remove all occurrences of a literal token, then trim Unicode whitespace."""
    return regexp_replace(replace(text, lit(token)), r"(?U)\A\s+|(?<!\s)\s++\z", "")


def parent_segment(path: Column | str) -> Column:
    """Return the second-to-last segment (possibly empty) of a '/'-separated path, or null if there is no slash."""
    return when(
        contains(path, lit("/")),
        substring_index(substring_index(path, "/", -2), "/", 1),
    )


def column_name(header: Column | str) -> Column:
    """A display header as a column name: 'Cost Center - ID' gives 'cost_center_id'."""
    return lower(replace(regexp_replace(header, "[- _]+", "_"), lit("?")))


def yes_flag(col_name: str) -> Column:
    """Return 1 where the column is exactly 'Yes' and 0 for anything else, including null."""
    return col(col_name).eqNullSafe("Yes").cast("int")


def yes_or_no(condition: Column) -> Column:
    """Return 'yes' where the condition is true and 'no' where it is false or null."""
    return when(condition, "yes").otherwise("no")


def recode(value: Column | str, mapping: Mapping) -> Column:
    """Look up the value in a small mapping, returning null if it is unmapped."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), value
    )
