"""An exact Jaccard self-join on word shingles, using R-trees of count vectors.

A large corpus does not fit in one tree, so Spark first partitions it into neighbourhoods that no similar pair crosses:

1. Identical sets are deduplicated. Each set references a few witnesses, and similar sets share at least one
   (:mod:`set_profiles`).
2. The connected components of the set-to-witness edges are the neighbourhoods. They are split into pages of bounded
   weight, and each task covers one or two pages (:mod:`set_pages`).
3. A task builds an R-tree per page, joins them using the count-vector bound, and verifies the candidate pairs. It
   returns a spanning forest rather than every matching pair. The connected components of all forests are the result.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, isnotnull, isnull, lit

from rosterlens.llm import set_pages
from rosterlens.llm.arrays import run_start_mask, flatten_bytes, concat_ranges
from rosterlens.llm.blocks import BLOCK_BYTES, Blocks
from rosterlens.llm.components import connected_components
from rosterlens.llm.count_tree import CountTree, count_vectors, is_similar
from rosterlens.llm.documents import KEY_COLUMNS, drop_documents
from rosterlens.llm.set_pages import PAGE_PAIR_KEY, PAGE_WEIGHT
from rosterlens.llm.set_profiles import set_profiles
from rosterlens.operators.joins import broadcast_if_small, lookup_join
from rosterlens.workspace import materialize, scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def similarity_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    page_weight: int = PAGE_WEIGHT,
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A to Z are lowercased. Shingles are compared by 64-bit hashes.
    Returns one row per document: its key, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    connected component. ``count_links`` adds ``n_links``, the number of other documents it is similar to. This
    requires verifying every link, whereas clustering only needs enough links to connect each component.

    A text with fewer than ``width`` words becomes a single shingle. A null text, or one without words, matches
    nothing. Duplicate rows produce one result. ``component_id`` is null only if no document in the component has an id.
    Other columns are ignored, and empty input gives empty output. ``block_bytes`` and ``page_weight`` only affect
    performance.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"percent must lie above 0 and not above 100, not at {percent}"
        )
    with scratch(docs.sparkSession) as persist_result:
        profiles = materialize(set_profiles(Blocks(docs, block_bytes), width, percent))
        non_empty = profiles.filter(isnotnull("digest"))
        shingles = non_empty.select("node", "shingles")
        sets = materialize(
            set_pages.with_oversized_flag(_distinct_sets(non_empty), page_weight)
        )
        run_tasks = functools.partial(_forests, shingles, percent, count_links)
        forests = run_tasks(
            set_pages.plan_single_page_tasks(sets.filter("NOT is_crowded"))
        )
        if not sets.filter("is_crowded").isEmpty():
            oversized = set_pages.with_slack(
                sets.filter("is_crowded"), shingles, percent
            )
            forests = forests.union(
                _join_oversized_neighbourhoods(
                    oversized, run_tasks, page_weight, percent, count_links
                )
            )

        columns = [*KEY_COLUMNS, "doc_id", "n_shingles"]
        empty_docs = profiles.filter(isnull("digest")).select(
            *columns, "doc_id", lit(0)
        )
        result = lookup_join(
            non_empty.select(*columns, "digest"),
            _resolve_classes(sets, forests),
            "digest",
        )
        result = result.select(*columns, "component_id", "n_links").union(empty_docs)
        return persist_result(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each class from :func:`similarity_classes`."""
    classes = similarity_classes(docs, width, percent)
    return drop_documents(
        docs, classes.filter(~col("doc_id").eqNullSafe(col("component_id")))
    )


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its ``neighbourhood`` and an initial singleton ``class``."""
    sets = materialize(
        profiles.groupBy("digest", "n_shingles", "witnesses").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    witness_edges = sets.select("node", explode("witnesses"))
    return _with_components(
        sets.drop("witnesses").withColumn("class", col("node")),
        witness_edges,
        "neighbourhood",
    )


def _with_components(sets: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Add each set's connected component as the column ``name`` and materialize the result."""
    labelled = sets.join(connected_components(edges), "node", "left")
    return materialize(
        labelled.withColumn(name, coalesce("component", "node")).drop("component")
    )


def _join_oversized_neighbourhoods(
    sets: DataFrame,
    run_tasks: Callable[[DataFrame], DataFrame],
    page_weight: int,
    percent: int,
    count_links: bool,
) -> DataFrame:
    if count_links:
        return run_tasks(set_pages.plan_cross_class_tasks(sets, page_weight, percent))
    initial_forests = run_tasks(set_pages.plan_initial_tasks(sets, page_weight))
    sets = _with_components(sets, initial_forests.select("node", "root"), "class")
    return initial_forests.union(
        run_tasks(set_pages.plan_cross_class_tasks(sets, page_weight, percent))
    )


def _forests(
    shingles: DataFrame, percent: int, count_links: bool, work: DataFrame
) -> DataFrame:
    return materialize(
        shingles.join(broadcast_if_small(materialize(work)), "node")
        .groupBy(*PAGE_PAIR_KEY)
        .applyInArrow(
            lambda sets: _join_pages(sets, percent, count_links),
            "node long, root long, partners long",
        )
    )


def _resolve_classes(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return each set's ``digest``, ``component_id`` and ``n_links``, which counts only verified links."""
    match_counts = forests.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    sets = sets.join(match_counts, "node", "left").select(
        "node", "digest", "first_id", n_links.alias("n_links")
    )
    sets = _with_components(sets, forests.select("node", "root"), "class")
    return lookup_join(
        sets,
        sets.groupBy("class").agg(F.min("first_id").alias("component_id")),
        "class",
    )


def _join_pages(sets: pa.Table, percent: int, count_links: bool) -> pa.Table:
    """Join a pair of pages, returning each matched set's union-find ``root`` and match count (``partners``)."""
    sets = sets.sort_by([("page", "ascending"), ("node", "ascending")])
    nodes, classes, copies, pages = (
        sets[name].to_numpy() for name in ("node", "class", "copies", "page")
    )
    data, offsets = flatten_bytes(sets["shingles"])
    shingles = data.view(np.uint64)
    sizes = np.diff(offsets) // 8
    points = count_vectors(shingles, sizes)
    right_start = pages.searchsorted(pages[-1])
    right_tree = CountTree(points[right_start:])
    left_tree = CountTree(points[:right_start]) if right_start else right_tree

    tokens = np.unique(shingles, return_inverse=True)[1]
    _, class_roots, class_indices = np.unique(
        classes, return_index=True, return_inverse=True
    )
    roots = class_roots[class_indices]
    match_counts = np.zeros(len(nodes), np.int64)
    for left, right in left_tree.join(right_tree, percent):
        should_verify = count_links | (roots[left] != roots[right + right_start])
        left = left[should_verify]
        right = right[should_verify] + right_start
        is_match = is_similar(
            _count_overlaps(tokens, sizes, left, right),
            sizes[left] + sizes[right],
            percent,
        )
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        roots = _union_roots(roots, left, right)
    return pa.table(
        {"node": nodes, "root": nodes[roots], "partners": match_counts}
    ).filter(match_counts > 0)


def _count_overlaps(
    tokens: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact intersection sizes by marking each left set's tokens and counting hits in its paired right sets."""
    overlaps = np.zeros(len(left), np.int64)
    marked = np.zeros(len(tokens), bool)
    order = np.argsort(left)
    starts = np.cumsum(sizes) - sizes
    for pairs in np.split(order, np.flatnonzero(run_start_mask(left[order])))[1:]:
        left_tokens = tokens[starts[left[pairs[0]]] :][: sizes[left[pairs[0]]]]
        right_sizes = sizes[right[pairs]]
        marked[left_tokens] = True
        hits = marked[tokens[concat_ranges(starts[right[pairs]], right_sizes)]]
        overlaps[pairs] = np.add.reduceat(
            hits, np.cumsum(right_sizes) - right_sizes, dtype=np.int64
        )
        marked[left_tokens] = False
    return overlaps


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair and return the new roots, attaching higher roots to lower ones and compressing paths."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
