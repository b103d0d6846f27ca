import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm import queries, suffix_dedup
from rosterlens.llm.external_memory import PriorityQueue, SpillConfig, SpillableArray
from rosterlens.llm.induced_sorting import descending_suffixes
from tests.llm.corpora import (
    distinct_documents,
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
    rank,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, length=50):
    """Yield each document's ID, size in bytes, removed spans and retained bytes."""
    first_rank_by_window = {}
    for doc_id, text in distinct_documents(rows):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_rank_by_window.setdefault(
                data[start : start + length], rank(doc_id)
            ) < rank(doc_id):
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def make_tape(data, spill_config):
    chunks = (
        np.frombuffer(data[start : start + 4096], np.uint8).astype(np.uint16) + 1
        for start in range(0, len(data), 4096)
    )
    return SpillableArray(
        spill_config, itertools.chain(chunks, [np.zeros(1, np.uint16)])
    )


def test_query_matches_brute_force_dedup(spark, corpus):
    data_dir, rows = corpus
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(rows)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)


@pytest.mark.parametrize(
    "length, widespread, hot", [(50, 2, 4), (11, 256, 20_000), (1, 256, 20_000)]
)
def test_results_are_unchanged_with_small_block_shard_and_memory_limits(
    spark, monkeypatch, length, widespread, hot
):
    monkeypatch.setattr(suffix_dedup, "WIDESPREAD", widespread)
    monkeypatch.setattr(suffix_dedup, "HOT", hot)
    rows = [row for row in generate_edge_case_rows(length) if len(row[1] or "") < 2000]
    result_df = suffix_dedup.remove_repeated_bytes(
        documents(spark, rows), length, 5000, 9000, memory_bytes=1 << 19
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, length))


def test_phrase_common_to_all_documents_does_not_skew_shards(spark, monkeypatch):
    rng = random.Random(6)
    original_fn = suffix_dedup.dealt
    shard_row_counts = []

    def record_shard_counts(passages_df, *args, **kwargs):
        shard_row_counts.extend(
            count
            for _, count in passages_df.dropna().groupBy("shard").count().collect()
        )
        return original_fn(passages_df, *args, **kwargs)

    monkeypatch.setattr(suffix_dedup, "dealt", record_shard_counts)
    monkeypatch.setattr(suffix_dedup, "HOT", 300)
    rows = [
        (
            i,
            f"{generate_text(rng, 8)} Subscribe to our weekly newsletter today {generate_text(rng, 8)}",
        )
        for i in range(600)
    ]
    result_df = suffix_dedup.remove_repeated_bytes(
        documents(spark, rows), block_bytes=50_000, shard_bytes=10_000
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(row[0], row[3]) for row in brute_force_substring_dedup(rows)],
    )
    assert (
        len(shard_row_counts) == 15
        and max(shard_row_counts) < sum(shard_row_counts) / 10
    )


@pytest.mark.parametrize("hot", [20, 20_000])
def test_shuffle_size_is_bounded_for_large_near_duplicate_cluster(
    spark, monkeypatch, hot
):
    rng = random.Random(7)
    original_fn = suffix_dedup.Blocks.after_census
    passage_sizes = []

    def record_passage_sizes(*args):
        passages_df = original_fn(*args)
        passage_sizes.extend(len(row.passage) for row in passages_df.dropna().collect())
        return passages_df

    monkeypatch.setattr(suffix_dedup.Blocks, "after_census", record_passage_sizes)
    monkeypatch.setattr(suffix_dedup, "WIDESPREAD", 10)
    monkeypatch.setattr(suffix_dedup, "HOT", hot)
    text = generate_text(rng, 250)
    rows = [(i, apply_random_edits(rng, text, i % 3)) for i in range(40)] + [
        (-1, text[700:760]),
        (40, text[300:360]),
    ]
    result_df = suffix_dedup.remove_repeated_bytes(
        documents(spark, rows), block_bytes=1000, shard_bytes=20_000
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(row[0], row[3]) for row in brute_force_substring_dedup(rows)],
    )
    assert 0 < sum(passage_sizes) < 2 * sum(len(text.encode()) for _, text in rows)


@pytest.mark.parametrize("memory", [500, 1 << 22])
def test_sorts_only_duplicate_windows(tmp_path, memory):
    rng = random.Random(8)
    short_repeat = rng.randbytes(45)
    long_repeat = rng.randbytes(60)
    texts = [
        bytes([i]) * 9 + (short_repeat if i % 10 else long_repeat) + bytes([i]) * 9
        for i in range(30)
    ]
    shard = suffix_dedup._Shard(50, SpillConfig(str(tmp_path), memory))
    for i, text in enumerate(texts):
        shard.append(
            np.array(list(text), np.uint16) + 1,
            np.array([len(text)]),
            np.array([[i, 0, i]]),
            np.array([0]),
        )
    trimmed_shard = shard.trimmed()
    assert len(trimmed_shard.text) < len(shard.text) / 3
    removed_positions = {
        (doc_key, position + offset)
        for spans in trimmed_shard.repeats()
        for (doc_key, _, _, offset), start, end in zip(*spans)
        for position in range(start, end)
    }
    assert removed_positions == set(itertools.product([10, 20], range(9, 69)))


@pytest.mark.parametrize("length", [1, 2, 3, 8, 10, 11, 50, 51, 52, 300])
def test_window_anchor_is_independent_of_position(length):
    data = (generate_text(random.Random(9), 900) + "a" * 400 + "ab " * 200).encode() * 6
    segments = suffix_dedup._build_segments(
        np.frombuffer(data, np.uint8), np.array([0, len(data)]), length
    )
    anchors = np.repeat(segments.anchors, segments.stops - segments.starts).tolist()
    anchor_by_window = {}
    assert len(anchors) == len(data) - length + 1
    assert all(
        anchor_by_window.setdefault(data[start : start + length], anchor) == anchor
        for start, anchor in enumerate(anchors)
    )


def test_matches_respect_document_boundaries_and_minimum_length(spark):
    text = "".join(map(chr, range(48, 123)))
    rows = [(1, text[:30]), (2, text[30:]), (3, text), (4, text[:49]), (5, text[1:51])]
    result_df = suffix_dedup.remove_repeated_bytes(documents(spark, rows))
    assert [row.doc_id for row in result_df.collect() if row.removed] == [5]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_same_rows(
        suffix_dedup.remove_repeated_bytes(documents(spark, rows)),
        brute_force_substring_dedup(rows),
    )


@settings(max_examples=80, deadline=None)
@given(
    st.text("abc", max_size=60),
    st.integers(1, 4),
    st.sampled_from([1, 2, 7, 50]),
    st.sampled_from([500, 1 << 22]),
)
def test_induced_sorting_returns_suffix_order_and_lcp_lengths(
    tmp_path_factory, text, copies, depth, memory
):
    data = text.encode() * copies
    spill_config = SpillConfig(str(tmp_path_factory.getbasetemp()), memory)
    positions, lcp_lengths = np.hstack(
        list(descending_suffixes(make_tape(data, spill_config), depth, spill_config))
    ).tolist()
    prefixes = [data[start : start + depth] for start in positions]
    assert sorted(positions) == list(range(len(data) + 1)) and prefixes == sorted(
        prefixes, reverse=True
    )
    assert lcp_lengths == [0] + [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)
    ]


def test_induced_sorting_spills_to_disk_and_stays_within_memory_limit(tmp_path):
    data = generate_text(random.Random(0), 35_000).encode() * 2
    spill_config = SpillConfig(str(tmp_path), 2 << 20)
    tracemalloc.start()
    suffix_count = 0
    previous_prefix = b"\xff"
    spilled_bytes = 0
    for positions, _ in descending_suffixes(
        make_tape(data, spill_config), 50, spill_config
    ):
        assert data[positions[0] : positions[0] + 50] <= previous_prefix
        suffix_count = suffix_count + len(positions)
        previous_prefix = data[positions[-1] : positions[-1] + 50]
        spilled_bytes = spilled_bytes or sum(
            file.stat().st_size for file in tmp_path.iterdir()
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        suffix_count == len(data) + 1
        and peak_bytes < spill_config.memory_bytes < spilled_bytes / 3
    )
    assert not list(tmp_path.iterdir())


def test_priority_queue_returns_spilled_rows_in_order(tmp_path):
    keys = np.random.default_rng(0).permutation(20_000) - 500
    queue = PriorityQueue(SpillConfig(str(tmp_path), 1 << 18))
    for batch in np.array_split(keys, 100):
        queue.push(np.column_stack([batch, -batch]))
    assert list(tmp_path.iterdir())
    assert np.concatenate(list(queue.drain())).tolist() == [
        [key, -key] for key in range(-500, 19_500)
    ]
