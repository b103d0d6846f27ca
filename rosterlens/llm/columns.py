"""Column expressions for tokenization and array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{N}]+"
# Appending to an array copies it, so prefix scans are computed in chunks of this size.
_CHUNK_SIZE = 128


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, which are unaffected by reformatting the text."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A direct reference in a lambda is re-evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` consecutive items. Shorter inputs yield an empty array."""

    def build_windows(values: Column) -> Column:
        first_items = F.slice(values, 1, greatest(size(values) - (width - 1), lit(0)))
        return transform(
            first_items,
            lambda first, i: combine(
                first, *(values[i + offset] for offset in range(1, width))
            ),
        )

    return bind(items, build_windows)


def shingles(tokens: Column, width: int) -> Column:
    """Return the shingles (word n-grams) of ``width`` consecutive tokens, each joined by spaces."""
    return sliding_windows(tokens, width, lambda *parts: concat_ws(" ", *parts))


def prefix_scan(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with initial value 0. ``merge`` must be associative, like sum or maximum."""
    zero = lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: concat(acc, array(merge(element_at(acc, -1), x))),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, zero, lambda acc, x: merge(acc, x))
        )
        prefixes = F.slice(scan(totals, zero), 1, size(chunks))
        return flatten(
            zip_with(
                chunks,
                prefixes,
                lambda chunk, prefix: F.slice(scan(chunk, prefix), 2, _CHUNK_SIZE),
            )
        )

    return bind(bind(numbers, split_into_chunks), scan_chunks)


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based ``positions``."""

    def select_remaining(values: Column) -> Column:
        remaining_indices = array_except(transform(values, lambda _, i: i), positions)
        return transform(remaining_indices, lambda i: values[i])

    return bind(items, select_remaining)
