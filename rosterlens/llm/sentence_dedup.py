"""Deduplicate passages using sliding windows of sentences, as in the C4 corpus (Raffel et al., 2020)."""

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
    flatten,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlens.llm.columns import bind, sliding_windows, drop_positions
from rosterlens.llm.documents import KEY_COLUMNS, select_keyed_documents
from rosterlens.operators.joins import salted_join
from rosterlens.workspace import materialize, scratch

SPAN_SENTENCES = 3
# Shorter spans, such as "Yes. No. Why?", repeat by chance, so they are extended with more sentences to this length.
MIN_SPAN_CHARS = 50
# Spans with fewer sentences also qualify at this length, so passages with little punctuation are not missed.
LONG_SPAN_CHARS = 150
# A newline, terminal punctuation followed by optional quotes or brackets and whitespace, or a full-width terminator.
SENTENCE_END_PATTERN = r"\n|[.!?][^\s\p{L}\p{N}]{0,4}\s|[。！？]+"
_SENTENCE_PATTERN = (
    rf"(?s)(?!\z)\s*+[^\n.!?。！？]*+.*?(?:{SENTENCE_END_PATTERN}|\z)\s*+"
)


def remove_repeated_sentences(
    docs: DataFrame,
    span_sentences: int = SPAN_SENTENCES,
    min_span_chars: int = MIN_SPAN_CHARS,
    long_span_chars: int = LONG_SPAN_CHARS,
) -> DataFrame:
    """Remove duplicate spans of ``span_sentences`` or more consecutive sentences, keeping the first occurrence.

    Occurrences are ordered by document ID, then by position in the document. Comparison ignores case and whitespace.
    A span must have at least ``min_span_chars`` non-whitespace characters; spans with fewer sentences also qualify if
    they have at least ``long_span_chars``. The remaining text is unchanged, including whitespace.

    Returns one row per input row, with ``doc_id``, ``n_sentences``, ``n_removed_sentences``, ``n_removed_chars`` and
    the remaining ``text``. Identical rows are not deduplicated against each other. Null IDs sort last. Null text
    becomes an empty string, text with no qualifying span is unchanged, and long texts are not truncated. Extra
    columns are ignored, and empty input yields empty output.
    """
    docs = select_keyed_documents(docs)
    min_chars_by_width = dict.fromkeys(range(1, span_sentences), long_span_chars) | {
        span_sentences: min_span_chars
    }
    with scratch(docs.sparkSession) as materialize_result:
        spans = materialize(_hash_spans(docs, min_chars_by_width))
        position = struct("doc_key", "first")
        span_stats = spans.groupBy("span_key").agg(
            F.min(position).alias("original"), F.count("*").alias("occurrences")
        )
        duplicates = materialize_result(
            salted_join(spans, span_stats.filter("occurrences > 1"), "span_key")
            .filter(position > col("original"))
            .groupBy(*KEY_COLUMNS)
            .agg(
                array_distinct(flatten(collect_set(sequence("first", "last")))).alias(
                    "removed"
                )
            )
        )

    with_removals = docs.join(duplicates, KEY_COLUMNS, "left").select(
        "doc_id",
        "text",
        _split_sentences(col("text")).alias("sentences"),
        coalesce("removed", array()).alias("removed"),
    )
    deduped_text = array_join(drop_positions(col("sentences"), col("removed")), "")
    return with_removals.withColumn(
        "rest", when(size("removed") > 0, deduped_text).otherwise(col("text"))
    ).select(
        "doc_id",
        size("sentences").cast("long").alias("n_sentences"),
        size("removed").cast("long").alias("n_removed_sentences"),
        (length("text") - length("rest")).cast("long").alias("n_removed_chars"),
        col("rest").alias("text"),
    )


def _split_sentences(text: Column) -> Column:
    """Split text into sentences that concatenate back to the original text."""
    return regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)


def _hash_spans(docs: DataFrame, min_chars_by_width: dict[int, int]) -> DataFrame:
    """Return the hash and ``first`` and ``last`` sentence indices of each window that meets ``min_chars_by_width``.

    Maximum-width windows with too few characters are extended until they reach the minimum.
    """
    max_width = max(min_chars_by_width)

    def build_span(*sentences: Column) -> Column:
        n_chars = sum(sentence["chars"] for sentence in sentences)
        key = xxhash64(*(sentence["hash"] for sentence in sentences))
        fields = (
            key.alias("span_key"),
            sentences[0]["number"].alias("first"),
            sentences[-1]["number"].alias("last"),
        )
        return when(n_chars >= min_chars_by_width[len(sentences)], struct(*fields))

    def build_all_spans(sentences: Column) -> Column:
        extended = _extended_spans(sentences, max_width, min_chars_by_width[max_width])
        return array_compact(
            concat(
                *(
                    sliding_windows(sentences, width, build_span)
                    for width in min_chars_by_width
                ),
                extended,
            )
        )

    def to_struct(sentence: Column, idx: Column) -> Column:
        return struct(
            xxhash64(sentence).alias("hash"),
            length(sentence).alias("chars"),
            idx.alias("number"),
        )

    normalised = transform(
        _split_sentences(lower("text")),
        lambda sentence: regexp_replace(sentence, r"\s+", ""),
    )
    return docs.select(
        *KEY_COLUMNS, inline(bind(transform(normalised, to_struct), build_all_spans))
    )


def _extended_spans(sentences: Column, width: int, min_chars: int) -> Column:
    """Extend each ``width``-sentence window under ``min_chars`` to the shortest qualifying span in each direction.

    Extending only forwards would miss the end of a duplicate passage. Entries are null where there is no span to add.
    """
    # Every sentence in non-blank text has at least one character, so this many sentences always reach min_chars.
    max_sentences = max(min_chars, width)

    def build_accumulator(count: Column, n_chars: Column) -> Column:
        return struct(count.alias("count"), n_chars.alias("chars"))

    def accumulate(acc: Column, n_chars: Column) -> Column:
        return when(
            acc["chars"] < min_chars,
            build_accumulator(acc["count"] + 1, acc["chars"] + n_chars),
        ).otherwise(acc)

    def build_span(first: Column, count: Column) -> Column:
        key = xxhash64(F.slice(sentences, first + 1, count)["hash"])
        return struct(
            key.alias("span_key"),
            first.alias("first"),
            (first + count - 1).alias("last"),
        )

    def extend_forward(sentence: Column) -> Column:
        def finish(acc: Column) -> Column:
            return when(
                acc["chars"] >= min_chars, build_span(sentence["number"], acc["count"])
            )

        following = F.slice(sentences, sentence["number"] + 1, max_sentences)
        return aggregate(
            following["chars"], build_accumulator(lit(0), lit(0)), accumulate, finish
        )

    def extend_backward(sentence: Column) -> Column:
        stop = sentence["number"] + 1

        def finish(acc: Column) -> Column:
            # Spans that need their last sentence to reach min_chars are already found by extending forwards.
            is_new = acc["chars"] - sentence["chars"] >= min_chars
            return when(is_new, build_span(stop - acc["count"], acc["count"]))

        count = least(stop, lit(max_sentences))
        preceding = F.slice(sentences, stop - count + 1, count)
        return aggregate(
            reverse(preceding["chars"]),
            build_accumulator(lit(0), lit(0)),
            accumulate,
            finish,
        )

    def extend_if_short(*window: Column) -> Column:
        is_short = sum(sentence["chars"] for sentence in window) < min_chars
        return when(
            is_short, array(extend_forward(window[0]), extend_backward(window[-1]))
        )

    return flatten(array_compact(sliding_windows(sentences, width, extend_if_short)))
