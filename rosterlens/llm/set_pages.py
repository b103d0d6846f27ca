"""Split neighbourhoods of candidate sets into pages and plan which page pairs to join.

Most neighbourhoods fit in one page. An oversized one, such as a large group of near-duplicates or documents generated
from one template, has too many page pairs to join them all. Two lossless pruning rules eliminate most pairs:

- Shingles unique to a set reduce its *slack*, its share of the differences allowed by the similarity threshold. Two
  sets can match only if their combined slack is non-negative.
- Sets already in the same class (connected component) need no further edge. Each page is therefore first joined with
  itself, the previous page and the set with the most slack, which clusters similar sets. Only sets that remain outside
  the largest class are then compared against other pages.

Member rows have ``neighbourhood``, ``node``, ``class``, ``n_shingles`` and ``copies``. Task DataFrames have one row per
member and page pair (``low_page``, ``high_page``) that includes the member's ``page``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from rosterlens.llm.arrays import flatten_bytes
from rosterlens.operators.joins import (
    broadcast_if_small,
    lookup_join,
    many_to_many_join,
)
from rosterlens.operators.positions import running_totals
from rosterlens.workspace import materialize

# A set's weight is its shingle count plus _SET_WEIGHT, which limits a page to 1,000 sets.
PAGE_WEIGHT = 500_000
_SET_WEIGHT = 500
PAGE_PAIR_KEY = ["neighbourhood", "low_page", "high_page"]
_TASK_COLUMNS = [*PAGE_PAIR_KEY, "page", "node", "class", "copies"]
# Sort keys within a neighbourhood: small classes share the first pages, and the largest class comes last.
_SMALL_CLASSES, _LARGEST_CLASS = -1, 2**63 - 1


def with_oversized_flag(members: DataFrame, page_weight: int) -> DataFrame:
    """Add ``is_crowded``, which is true if the member's neighbourhood does not fit in one page."""
    oversized_flags = members.groupBy("neighbourhood").agg(
        (F.sum(_weight()) > page_weight).alias("is_crowded")
    )
    return lookup_join(
        members, oversized_flags.filter("is_crowded"), "neighbourhood", "left"
    ).fillna(False)


def plan_single_page_tasks(members: DataFrame) -> DataFrame:
    """Plan one self-join task per neighbourhood, treating each as a single page."""
    first_page = lit(0).cast("long")
    return members.withColumns(
        dict.fromkeys(("low_page", "high_page", "page"), first_page)
    ).select(*_TASK_COLUMNS)


def with_slack(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Add ``slack`` and drop members with too little slack to match any set. ``shingles`` is keyed by ``node``."""
    unique_counts = (
        shingles.join(broadcast_if_small(members.select("node")), "node", "semi")
        .mapInArrow(_count_shingle_frequencies, "shingle long, node long, holders long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    diff_budget = (100 - percent) * col("n_shingles")
    n_unique = coalesce("n_own", lit(0))
    members = members.join(unique_counts, "node", "left").filter(
        100 * n_unique <= diff_budget
    )
    members = materialize(
        members.withColumn("slack", diff_budget - (100 + percent) * n_unique)
    )
    max_slack = members.groupBy("neighbourhood").agg(F.max("slack").alias("most_slack"))
    return (
        lookup_join(members, max_slack, "neighbourhood")
        .filter("slack + most_slack >= 0")
        .drop("n_own", "most_slack")
    )


def plan_initial_tasks(members: DataFrame, page_weight: int) -> DataFrame:
    """Pair each page with itself, the previous page and page 0, which contains only the set with the most slack."""
    members = _assign_pages(
        members, [], expr(f"(weight_before + {page_weight - 1}) div {page_weight}")
    )
    low_page = expr("explode(array_distinct(array(0L, page - 1, page))) AS low_page")
    pages = members.select("neighbourhood", "page").filter("page > 0").distinct()
    return _work(
        members, pages.select("neighbourhood", low_page, col("page").alias("high_page"))
    )


def plan_cross_class_tasks(
    members: DataFrame, page_weight: int, percent: int
) -> DataFrame:
    """Plan a task for every page pair that could contain a match between two different classes."""
    class_weights = members.groupBy("neighbourhood", "class").agg(
        F.sum(_weight()).alias("weight")
    )
    large_classes = class_weights.filter(col("weight") > page_weight)
    largest = large_classes.groupBy("neighbourhood").agg(
        F.max(struct("weight", "class"))["class"].alias("largest")
    )
    sort_key = when(col("class") == col("largest"), _LARGEST_CLASS).otherwise(
        col("class")
    )
    class_sort_keys = large_classes.join(largest, "neighbourhood").select(
        "class", sort_key.alias("stretch")
    )
    members = lookup_join(members, class_sort_keys, "class", "left").fillna(
        _SMALL_CLASSES, ["stretch"]
    )
    members = _assign_pages(
        members, ["stretch"], expr(f"weight_before div {page_weight}")
    )

    page_stats = struct(
        "page",
        F.min("stretch").alias("first"),
        F.max("stretch").alias("last"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.max("slack").alias("slack"),
    )
    pages = (
        members.groupBy("neighbourhood", "page")
        .agg(page_stats.alias("low"))
        .drop("page")
    )
    pages_outside_largest = pages.filter(col("low.first") != _LARGEST_CLASS)
    page_pairs = (
        many_to_many_join(
            pages_outside_largest, pages.toDF("neighbourhood", "high"), "neighbourhood"
        )
        .filter("low.page <= high.page AND low.slack + high.slack >= 0")
        .filter(f"low.first = {_SMALL_CLASSES} OR low.first < high.last")
        .filter(
            f"100 * least(low.largest, high.largest) >= {percent} * greatest(low.smallest, high.smallest)"
        )
    )
    return _work(
        members,
        page_pairs.select("neighbourhood", "low.page", "high.page").toDF(
            *PAGE_PAIR_KEY
        ),
    )


def _weight() -> Column:
    return col("n_shingles") + _SET_WEIGHT


def _assign_pages(
    members: DataFrame, order_by: list[str], page_expr: Column
) -> DataFrame:
    """Materialize members with a ``page`` derived from the preceding rows' weight, by ``order_by`` then descending slack."""
    members = members.withColumns({"weight": _weight(), "strain": -col("slack")})
    with_totals = running_totals(
        members, ["weight"], [*order_by, "strain", "node"], ["neighbourhood"]
    )
    return materialize(with_totals.withColumn("page", page_expr))


def _work(members: DataFrame, page_pairs: DataFrame) -> DataFrame:
    exploded_pairs = page_pairs.withColumn(
        "page", explode(array_distinct(array("low_page", "high_page")))
    )
    return members.join(exploded_pairs, ["neighbourhood", "page"]).select(
        *_TASK_COLUMNS
    )


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles, with the first node and the number of sets that contain each."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["shingles"])
        shingles, first_indices, counts = np.unique(
            data.view(np.int64), return_index=True, return_counts=True
        )
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets) // 8)
        yield pa.record_batch(
            {"shingle": shingles, "node": nodes[first_indices], "holders": counts}
        )
