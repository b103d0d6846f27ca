import itertools
import random

import numpy as np
import pytest

from rosterlens.llm import jaccard_join, queries
from rosterlens.llm.components import connected_components
from rosterlens.llm.count_tree import CountTree, count_vectors
from rosterlens.llm.documents import KEY_COLUMNS
from rosterlens.llm.jaccard_join import drop_near_duplicates, similarity_classes
from rosterlens.llm.shingle_sets import signatures
from rosterlens.sources.tables import create_local_df, read_table
from tests.llm.corpora import (
    distinct_documents,
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_clusters(rows, width, percent):
    docs, shingle_sets = distinct_documents(rows), []
    for _, text in docs:
        words = text.encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )
    labels, degrees = list(range(len(docs))), [0] * len(docs)
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc[0], len(shingle_sets[i]), docs[labels[i]][0], degrees[i])
        for i, doc in enumerate(docs)
    ]


def test_similar_documents_matches_brute_force(spark, corpus):
    folder, rows = corpus
    expected = brute_force_clusters(rows, 3, 90)
    with_links_df = queries.similar_documents(spark, folder)
    assert with_links_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(with_links_df, expected)
    without_links_df = similarity_classes(read_table(spark, folder, "documents"), 3, 90)
    assert_same_rows(without_links_df.drop(*KEY_COLUMNS), [row[:3] for row in expected])


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_skewed_group_and_chain_across_blocks_and_pages(spark, count_links):
    rng = random.Random(8)
    original = generate_text(rng, 125)
    chain = [generate_text(rng, 200)]
    for _ in range(40):
        chain.append(
            apply_random_edits(rng, chain[-1], 2) + " " + generate_text(rng, 4)
        )
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(150)
    ] + chain
    rows = generate_edge_case_rows() + list(
        zip(rng.sample(range(1000, 2000), len(texts)), texts)
    )
    size_options = {"block_bytes": 30_000, "page_weight": 15_000}
    clusters_df = similarity_classes(
        documents(spark, rows), count_links=count_links, **size_options
    )
    assert_same_rows(
        clusters_df.drop(*KEY_COLUMNS),
        [row[: 3 + count_links] for row in brute_force_clusters(rows, 5, 80)],
    )


def test_join_avoids_quadratic_work_on_near_duplicates_and_templated_text(
    spark, monkeypatch
):
    rng = random.Random(9)
    original_forests = jaccard_join._forests
    join_row_counts = []

    def forests_spy(*args):
        join_row_counts.append(args[-1].count())
        return original_forests(*args)

    monkeypatch.setattr(jaccard_join, "_forests", forests_spy)
    original = generate_text(rng, 90)
    template = generate_text(rng, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(600)]
    texts += [
        f"{template} {generate_text(rng, rng.randint(5, 40))}" for _ in range(600)
    ]
    rows = list(enumerate(texts))
    clusters_df = similarity_classes(documents(spark, rows), page_weight=12_000)
    assert_same_rows(
        clusters_df.drop(*KEY_COLUMNS),
        [row[:3] for row in brute_force_clusters(rows, 5, 80)],
    )
    # Each group spans 30 pages, so an all-pairs page join would read every shingle set 30 times.
    assert sum(join_row_counts) < 4 * len(rows)


def test_deduplication_keeps_min_id_per_cluster_with_all_columns(spark):
    words = [f"w{i}" for i in range(10)]
    expected = [
        (2, " ".join(words)),
        (3, " ".join(words[4:])),
        (4, None),
        (5, None),
        (6, "É"),
        (6, "É"),
        (7, "é"),
    ]
    rows = [*expected, (9, "\t".join(words[:8]).upper()), (None, "é")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows), width=1),
        documents(spark, expected).collect(),
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_signature_overlap_exceeds_slack_at_threshold(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 300), 1023, 1024, 1025, 1100]:
        tokens, diff_size = (
            rng.integers(0, 2**64, union_size, np.uint64),
            union_size * (100 - percent) // 100,
        )
        for offset in {0, diff_size // 2}:
            left, right = (
                signatures(np.sort(side), percent)
                for side in (tokens[offset:], tokens[: union_size - diff_size + offset])
            )
            assert any(
                len(np.intersect1d(a.values, b.values)) > a.spare
                for a in left
                for b in right
            )


def test_count_tree_join_returns_exactly_the_pairs_within_bound():
    rng = np.random.default_rng(1)
    sizes = rng.integers(20, 90, 300)
    vectors = count_vectors(rng.integers(0, 2**64, sizes.sum(), np.uint64), sizes)
    max_overlap = np.minimum(vectors[:, None], vectors[None]).sum(axis=2, dtype=int)
    is_candidate = 100 * max_overlap >= 60 * (
        sizes[:, None] + sizes[None] - max_overlap
    )
    tree = CountTree(vectors)
    self_join_pairs = np.sort(np.hstack(list(tree.join(tree, 60))), axis=0).T.tolist()
    assert (
        sorted(self_join_pairs) == np.argwhere(np.triu(is_candidate, 1)).tolist()
        and 0 < is_candidate.mean() < 0.25
    )
    cross_tree_pairs = np.hstack(list(CountTree(vectors[:5]).join(tree, 60))).T.tolist()
    assert sorted(cross_tree_pairs) == np.argwhere(is_candidate[:5]).tolist()


def test_connected_components_on_long_path_and_large_star(spark):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(100, leaf) for leaf in range(100, 400)]
        + [(900, 900)]
    )
    labels = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert labels == {
        **dict.fromkeys(range(61), labels[0]),
        **dict.fromkeys(range(100, 400), labels[100]),
    }
    assert labels[0] <= 60 < labels[100]
