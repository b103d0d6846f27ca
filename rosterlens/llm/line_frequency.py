"""Quality filtering: remove per-host boilerplate lines and reject documents with too little remaining content."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    flatten,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rosterlens.llm.columns import (
    WORD_PATTERN,
    bind,
    sliding_windows,
    drop_positions,
    words,
)
from rosterlens.llm.documents import KEY_COLUMNS, select_keyed_documents
from rosterlens.operators.joins import lookup_join
from rosterlens.workspace import materialize, scratch

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_WORDS = 3


class QualityThresholds(NamedTuple):
    """Thresholds for boilerplate detection and document rejection."""

    # A line is boilerplate if its per-host document frequency exceeds this. Short lines must also exceed the share.
    max_documents: int = 5
    max_share_of_host: float = 0.001
    # A document is marked ``depleted`` if more than this fraction of its alphanumeric characters is boilerplate.
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50
    # Lines with at most this many alphanumeric characters are short and may repeat by chance in a large host.
    short_line_chars: int = 30


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate lines and compute the quality metrics that determine the ``kept`` flag.

    Lines are compared on their lowercased alphanumeric characters, with all numbers treated as equal. Lines with no
    alphanumeric characters are retained. ``host_col`` names the column holding each document's host; null is treated
    as its own host. The document frequency threshold scales with host size only for short lines.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicate lines containing at least one word) and
      ``n_repeat_words`` (words covered by a repeated word trigram) are computed on the original text.
    - ``base_failed`` is true if the document has too few words or too high a fraction of repeated words.
    - ``n_removed_lines``, ``removed_share`` and ``depleted`` describe the removal, and ``text`` is the cleaned text.

    Returns one row per input row; duplicate rows count as one document. Null or empty text has all metrics set to 0
    and is rejected. Long texts are not truncated. Extra columns are ignored, and empty input yields empty output.
    """
    docs = select_keyed_documents(docs, xxhash64(host_col).alias("host_key"))
    with scratch(docs.sparkSession) as materialize_result:
        lines = materialize(_explode_lines(docs, limits.short_line_chars))
        boilerplate = materialize(_find_boilerplate(lines, limits))
        removals = materialize_result(
            lookup_join(lines, boilerplate, "line_key", "semi")
            .groupBy(*KEY_COLUMNS, "host_key")
            .agg(collect_set(struct("line_no", "share")).alias("removed"))
        )

    with_metrics = docs.select("*", inline(array(_quality_metrics(col("text"))))).join(
        removals, [*KEY_COLUMNS, "host_key"], "left"
    )
    n_words = col("n_words")
    removed = coalesce(sort_array("removed"), array())
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeated_percent * n_words
    )
    removed_share = F.round(
        aggregate(removed, lit(0.0), lambda acc, line: acc + line["share"]), 9
    )
    depleted = removed_share > limits.max_removed_share
    return with_metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        size(removed).cast("long").alias("n_removed_lines"),
        removed_share.alias("removed_share"),
        depleted.alias("depleted"),
        array_join(drop_positions(split("text", "\n"), removed["line_no"]), "\n").alias(
            "text"
        ),
    )


def _explode_lines(docs: DataFrame, short_line_chars: int) -> DataFrame:
    """Return one row per non-empty normalised line: its per-host hash, ``share`` of the document and ``is_long``."""
    normalised = regexp_replace(
        regexp_replace(lower("text"), r"[^\p{L}\p{N}\n]+", ""), "[0-9]+", "0"
    )

    def build_line_structs(lines: Column) -> Column:
        def to_struct(line: Column, total_chars: Column) -> Column:
            share = try_divide(length(line), total_chars)
            is_long = (length(line) > short_line_chars).alias("is_long")
            return struct(
                xxhash64("host_key", line).alias("line_key"),
                share.alias("share"),
                is_long,
            )

        total_chars = length(array_join(lines, ""))
        return bind(
            total_chars,
            lambda total_chars: transform(
                lines, lambda line: to_struct(line, total_chars)
            ),
        )

    lines = posexplode(bind(split(normalised, "\n"), build_line_structs)).alias(
        "line_no", "line"
    )
    return (
        docs.select(*KEY_COLUMNS, "host_key", lines)
        .select(*KEY_COLUMNS, "host_key", "line_no", "line.*")
        .filter("share > 0")
    )


def _find_boilerplate(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    host_counts = lines.groupBy("host_key").agg(
        count_distinct(*KEY_COLUMNS).alias("host_documents")
    )
    line_counts = lines.groupBy("host_key", "line_key", "is_long").agg(
        count_distinct(*KEY_COLUMNS).alias("documents")
    )
    frequent_lines = lookup_join(
        line_counts.filter(col("documents") > limits.max_documents),
        materialize(host_counts),
        "host_key",
    )
    exceeds_host_share = col("documents") > limits.max_share_of_host * col(
        "host_documents"
    )
    return frequent_lines.filter(col("is_long") | exceeds_host_share).select("line_key")


def _quality_metrics(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_metrics(tokens: Column) -> Column:
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return bind(words(text), compute_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting position-tagged n-grams so duplicates are adjacent."""
    ngrams = sliding_windows(
        tokens, REPEAT_NGRAM_WORDS, lambda *parts: concat_ws(" ", *parts)
    )
    sorted_ngrams = sort_array(
        transform(ngrams, lambda ngram, pos: concat_ws("\t", ngram, pos.cast("string")))
    )

    def get_duplicate_positions(*pair: Column) -> Column:
        first, second = (substring_index(entry, "\t", 1) for entry in pair)
        starts = [substring_index(entry, "\t", -1).cast("int") for entry in pair]
        return when(
            first == second,
            concat(*(sequence(pos, pos + (REPEAT_NGRAM_WORDS - 1)) for pos in starts)),
        )

    return size(
        array_distinct(
            flatten(
                array_compact(
                    sliding_windows(sorted_ngrams, 2, get_duplicate_positions)
                )
            )
        )
    )
