import random
from collections import Counter

import pytest

from rosterlens.llm import queries
from rosterlens.llm.mixing import apply_mix, plan_mix, sampled_word_counts
from rosterlens.sources.tables import create_local_df
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows


def size(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        rate = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if rate * weights[source] > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3.0 * source_sizes[source]
            del weights[source]


def test_targets_are_capped_and_met(spark, corpus):
    data_dir, rows = corpus
    rows, source_sizes = set(rows), Counter()
    for _, text, source in rows:
        source_sizes[source] += size(text)
    targets = compute_redistributed_targets(source_sizes)
    mix = queries.source_mix(spark, data_dir).collect()
    expected = [
        (doc_id, size(text), source_sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in mix], expected)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in mix)
    assert (
        0
        <= sum(source_sizes.values()) - sum(row.taken for row in mix)
        < max(row.size for row in mix)
    )
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert sum(row.taken for row in source_rows) >= target - max(
            row.size for row in source_rows
        )


def test_every_prefix_is_balanced_and_order_is_independent_of_partitioning(
    spark, settings
):
    rng = random.Random(5)
    rows = [
        (i, generate_text(rng, 10), "big" if i % 4 else "small") for i in range(400)
    ] + [(999, "left out", "other")]
    weights_df = create_local_df(
        spark,
        [("big", 1.0), ("small", 1.0), ("other", None)],
        "source string, weight double",
    )

    def collect_mix(docs_df):
        mixed_df = apply_mix(docs_df, plan_mix(docs_df, weights_df))
        return (
            mixed_df.select("word_offset", "doc_id", "source", "epoch", "size")
            .orderBy("word_offset")
            .collect()
        )

    mixed_rows = collect_mix(documents(spark, rows))
    assert [row.word_offset for row in mixed_rows] == list(range(0, 4000, 10))
    assert [row.source for row in mixed_rows] == ["big", "small"] * 200
    first_epoch, second_epoch = (
        [row.doc_id for row in mixed_rows[1::2] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert (
        first_epoch != second_epoch
        and sorted(first_epoch)
        == sorted(second_epoch)
        == list(range(0, 400, 4))
        != first_epoch
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_mix(documents(spark, rows[::-1])) == mixed_rows


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "web")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    word_counts_df = sampled_word_counts(queries.standard_mix(documents(spark, rows)))
    assert_same_rows(
        word_counts_df, [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
    )
