"""Detect benchmark contamination in training documents using size-partitioned MinHash containment search.

A 15-word item inside a 20,000-word document has a Jaccard similarity near zero, so fixed-length signatures would not
match. Instead, signature length scales with set size, as in Zhu et al., "LSH Ensemble" (2016), and the larger side
is screened against the smaller side's sketches, as in Ondov et al., "Mash Screen" (2019):

1. Items are partitioned by size, in powers of two. A partition's upper bound determines the length k of its bottom-k
   MinHash signatures: one more than the number of shingles that may be missing from a containing document.
2. A document's signature holds its minimum hashes up to the largest value in any partition whose items can fit in it.
3. A pair is a candidate if the signatures share as many values as the containment threshold implies, so there are no
   false negatives. Candidates are then verified against the actual shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlens.llm.columns import bind, shingles, extract_terms, sliding_windows
from rosterlens.llm.documents import KEY_COLUMNS, drop_documents, select_keyed_documents
from rosterlens.operators.joins import broadcast_if_small
from rosterlens.workspace import materialize, scratch

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document has at least ``percent`` of the item's shingles.

    ``benchmark`` has ``item_id`` and ``text`` columns. Shingles are ``width`` consecutive words, ignoring case and
    punctuation. The result has the document's key, ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles``
    and ``containment``. Items and documents with null text or fewer than ``width`` words never match. Duplicate rows
    on either side count once, and null ids are preserved. Long texts are never truncated. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"percent must lie above 0 and not above 100, not at {percent}"
        )
    docs = select_keyed_documents(docs)
    with scratch(docs.sparkSession) as persist_result:
        items = materialize(_shingle_benchmark_items(benchmark, width, percent))
        candidates = materialize(
            _find_candidates(
                docs, materialize(_minhash_signatures(items, percent)), width
            )
        )
        return persist_result(
            _verify_candidates(docs, candidates, items, width).distinct()
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` detects a benchmark item."""
    return drop_documents(docs, find_leaks(docs, benchmark, width, percent))


def _max_missing_shingles(size: Column, percent: int) -> Column:
    """Return how many of an item's shingles can be missing from a document that meets the containment threshold."""
    return floor(size.cast("long") * (100 - percent) / 100).cast("int")


def _shingle_benchmark_items(
    benchmark: DataFrame, width: int, percent: int
) -> DataFrame:
    terms = extract_terms(col("text"))
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        xxhash64("item_id", "text").alias("item_key"),
        "item_id",
        array_distinct(shingles(terms, width)).alias("shingles"),
        sort_array(array_distinct(sliding_windows(terms, width, xxhash64))).alias(
            "hashes"
        ),
    )
    size = F.size("shingles")
    return items.filter(size > 0).withColumns(
        {"size": size, "may_lack": _max_missing_shingles(size, percent)}
    )


def _minhash_signatures(items: DataFrame, percent: int) -> DataFrame:
    """Compute bottom-k MinHash signatures, with one row per item and hash value."""
    upper_bound = F.pow(2, ceil(log2("size")))
    signature_length = least(
        _max_missing_shingles(upper_bound, percent) + 1, col("size")
    )
    return items.select(
        "item_key",
        upper_bound.alias("partition"),
        (col("size") - col("may_lack")).alias("overlap_needed"),
        (signature_length - col("may_lack")).alias("agreements_needed"),
        explode(F.slice("hashes", 1, signature_length)).alias("min_hash"),
    )


def _find_candidates(docs: DataFrame, signatures: DataFrame, width: int) -> DataFrame:
    partition_stats = (
        signatures.groupBy("partition")
        .agg(F.min("overlap_needed"), F.max("min_hash"))
        .collect()
    )

    def build_signature(hashes: Column) -> Column:
        hash_cutoff = lit(None).cast("long")
        for _, min_overlap, max_hash in partition_stats:
            hash_cutoff = greatest(
                hash_cutoff, when(F.size(hashes) >= min_overlap, lit(max_hash))
            )
        return bind(
            hash_cutoff,
            lambda cutoff: array_distinct(
                F.filter(hashes, lambda value: value <= cutoff)
            ),
        )

    doc_hashes = explode(
        bind(
            sliding_windows(extract_terms(col("text")), width, xxhash64),
            build_signature,
        )
    )
    return (
        docs.select(*KEY_COLUMNS, doc_hashes.alias("min_hash"))
        .join(broadcast_if_small(signatures), "min_hash")
        .groupBy(*KEY_COLUMNS, "item_key", "agreements_needed")
        .count()
        .filter(col("count") >= col("agreements_needed"))
        .select(*KEY_COLUMNS, "item_key")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Filter candidate pairs by exact shingle overlap, shingling each document once for all its candidate items."""
    items_by_doc = (
        candidates.join(items, "item_key")
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_list(struct("item_id", "shingles", "size", "may_lack")).alias(
                "items"
            )
        )
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select(*KEY_COLUMNS)), KEY_COLUMNS, "semi"
    ).join(items_by_doc, KEY_COLUMNS)

    def count_overlaps(matched_shingles: Column) -> Column:
        return transform(
            "items",
            lambda item: item.withField(
                "shingles", F.size(array_intersect(matched_shingles, item["shingles"]))
            ),
        )

    matched_shingles = array_intersect(
        shingles(extract_terms(col("text")), width), flatten("items.shingles")
    )
    return (
        candidate_docs.select(
            *KEY_COLUMNS, "doc_id", inline(bind(matched_shingles, count_overlaps))
        )
        .filter(col("shingles") >= col("size") - col("may_lack"))
        .select(
            *KEY_COLUMNS,
            "doc_id",
            "item_id",
            col("size").alias("item_shingles"),
            col("shingles").alias("shared_shingles"),
            (col("shingles") / col("size")).alias("containment"),
        )
    )
