"""Detect and redact credentials, using a trigram index as a prefilter to skip most regex evaluations.

Posting lists are bitmaps over blocks of 64 document IDs. This spreads common trigrams across all blocks to avoid
skew, and lets a rule's Boolean query be evaluated for 64 documents at a time with bitwise AND and OR.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rosterlens.llm.columns import bind, prefix_scan
from rosterlens.llm.documents import select_keyed_documents, row_struct
from rosterlens.llm.trigram_queries import (
    TRIGRAM_PATTERN,
    Query,
    trigram_query,
    trigrams_of,
)
from rosterlens.operators.joins import broadcast_if_small
from rosterlens.workspace import materialize

# Long texts are indexed in chunks that end at whitespace, so no trigram crosses a chunk boundary.
_CHUNK_PATTERN = r"(?s).{1,65536}[!-~]*"


class SecretRule(NamedTuple):
    """Detection rule that reports leftmost ``pattern`` matches whose ``group`` has at least ``min_length`` characters.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Matches a value assigned to a credential-like key.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\sA-Za-z0-9+/=]*+-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with a bitmap of matching ``documents`` per ``trigram`` and ID ``block``."""
    chunks = select_keyed_documents(docs).select(
        _bitmap_block().alias("block"),
        _bitmap_mask().alias("bit"),
        explode(regexp_extract_all(lower("text"), lit(_CHUNK_PATTERN), 0)).alias(
            "piece"
        ),
    )
    trigrams = explode(
        array_distinct(regexp_extract_all("piece", lit(TRIGRAM_PATTERN), 1))
    )
    postings = chunks.select("block", "bit", trigrams.alias("trigram"))
    return postings.groupBy("trigram", "block").agg(bit_or("bit").alias("documents"))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (kind, start, end) structs sorted by start, then rule order.

    Offsets are zero-based, end-exclusive and measured in code points. Spans of different kinds may overlap. Each rule
    runs only on documents matching its trigram query; rules with no required trigrams run on all documents. Pass a
    precomputed :func:`trigram_index` of ``docs`` as ``index`` to rescan a corpus with new rules.

    Returns one row per input row, including duplicates and rows with a null ID. Null or empty text has no secrets,
    and long texts are not truncated. Extra columns are ignored, and empty input yields empty output.
    """
    flagged_docs = _with_candidate_flags(select_keyed_documents(docs), rules, index)
    return flagged_docs.select("doc_id", _match_rules(rules, length).alias("secrets"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``docs`` with ``marker``, merging overlapping spans. Null text stays null."""
    flagged_docs = _with_candidate_flags(
        select_keyed_documents(docs, row_struct()), rules, None
    )

    def redact(secrets: Column) -> Column:
        redacted_text = bind(
            col("text").cast("binary"),
            lambda text_bytes: array_join(
                _text_outside_spans(text_bytes, secrets), marker
            ),
        )
        return when(F.size(secrets) > 0, redacted_text).otherwise(col("row.text"))

    row = col("row").withField("text", bind(_match_rules(rules, octet_length), redact))
    return flagged_docs.select(row.alias("row")).select("row.*")


def _bitmap_block() -> Column:
    return shiftright("doc_key", 6)


def _bitmap_mask() -> Column:
    return expr("shiftleft(1L, int(doc_key & 63))")


def _with_candidate_flags(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Add ``suspected``, an array of per-rule flags indicating whether the document needs a regex scan."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    candidates = materialize(
        (trigram_index(docs) if index is None else index)
        .filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "documents"))).alias(
                "postings"
            )
        )
        .select("block", array(*map(_query_bitmap, queries)).alias("candidates"))
    )
    candidate_flags = (
        (
            col("candidates")[rule_idx].bitwiseAND(_bitmap_mask()) != 0
            if query
            else lit(True)
        )
        for rule_idx, query in enumerate(queries)
    )
    joined = docs.withColumn("block", _bitmap_block()).join(
        broadcast_if_small(candidates), "block", "left"
    )
    return joined.withColumn("suspected", array(*candidate_flags))


def _query_bitmap(query: Query) -> Column:
    """Return the bitmap of documents in a block that satisfy ``query``."""
    empty_bitmap = lit(0).cast("long")
    full_bitmap = lit(-1).cast("long")

    def intersect_postings(trigrams: frozenset[str]) -> Column:
        postings = (
            coalesce(col("postings")[trigram], empty_bitmap)
            for trigram in sorted(trigrams)
        )
        return functools.reduce(lambda a, b: a.bitwiseAND(b), postings)

    clauses = (
        functools.reduce(lambda a, b: a.bitwiseOR(b), map(intersect_postings, clause))
        for clause in query
    )
    return functools.reduce(lambda a, b: a.bitwiseAND(b), clauses, full_bitmap)


def _match_rules(
    rules: Sequence[SecretRule], size: Callable[[Column], Column]
) -> Column:
    """Return the matched spans for all rules, with offsets in the unit measured by ``size``."""
    spans_by_rule = (
        when(col("suspected")[rule_idx], _match_rule(rule, rule_idx, size))
        for rule_idx, rule in enumerate(rules)
    )
    sorted_spans = sort_array(flatten(array_compact(array(*spans_by_rule))))
    return transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _match_rule(
    rule: SecretRule, rule_idx: int, size: Callable[[Column], Column]
) -> Column:
    """Return a rule's spans, or null if nothing matches. End offsets are prefix sums of gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - size(match),
            "rule": lit(rule_idx),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, F.size(matches))
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: size(gap) + size(match)),
            operator.add,
        )
        valid_spans = zip_with(
            zip_with(matches, end_offsets, build_span),
            (
                regexp_extract_all("text", lit(rule.pattern), rule.group)
                if rule.group
                else matches
            ),
            lambda span, secret: when(length(secret) >= rule.min_length, span),
        )
        return when(F.size(matches) > 0, array_compact(valid_spans))

    return bind(regexp_extract_all("text", lit(rule.pattern), 0), locate_matches)


def _text_outside_spans(text_bytes: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the byte spans, treating overlapping spans as one."""
    starts = concat(array(lit(0).cast("long")), prefix_scan(spans["end"], greatest))
    ends = concat(spans["start"], array(length(text_bytes).cast("long")))

    def extract_segment(start: Column, end: Column) -> Column:
        segment = substring(
            text_bytes, (start + 1).cast("int"), (end - start).cast("int")
        )
        return when(start <= end, segment.cast("string"))

    return zip_with(starts, ends, extract_segment)
