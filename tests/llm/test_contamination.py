import random
import re

import pyarrow.parquet as pq
import pytest

from rosterlens.llm import queries
from rosterlens.llm.contamination import drop_contaminated, find_leaks
from rosterlens.llm.documents import KEY_COLUMNS
from rosterlens.operators import joins
from rosterlens.sources.tables import create_local_df
from tests.llm.corpora import (
    distinct_documents,
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, sample_folder


def brute_force_contamination(rows, items, percent=80):
    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    items = [(item_id, extract_shingles(text)) for item_id, text in set(items)]
    for doc_id, text in distinct_documents(rows):
        doc_shingles = extract_shingles(text)
        for item_id, shingles in items:
            if shingles and 100 * len(shingles & doc_shingles) >= percent * len(
                shingles
            ):
                yield doc_id, item_id, len(shingles), len(shingles & doc_shingles), len(
                    shingles & doc_shingles
                ) / len(shingles)


def benchmark(spark, items):
    return create_local_df(
        spark, [(*item, 1) for item in items], "item_id long, text string, size int"
    )


@pytest.mark.parametrize(
    "percent, broadcast_rows", [(80, joins.BROADCAST_ROWS), (45, 0)]
)
def test_finds_all_pairs_near_threshold(spark, monkeypatch, percent, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(percent)
    items = [
        (item_id, generate_text(rng, rng.choice([5, 6, 14, 30, 70, 200])))
        for item_id in range(40)
    ]
    leaks = [
        apply_random_edits(rng, text, n_edits)
        for _, text in items
        for n_edits in (0, 1, 2, 5)
    ]
    rows = generate_edge_case_rows() + [
        (1000 + i, f"{generate_text(rng, 200)} {text}") for i, text in enumerate(leaks)
    ]
    rows += [
        (
            None,
            generate_text(rng, 20_000)
            + "\n"
            + " -- ".join(text.title() for _, text in items),
        )
    ]
    rows += rows[-5:]
    items += [items[0], (None, items[1][1]), (90, None), (91, ""), (92, "ka")]
    expected = list(brute_force_contamination(rows, items, percent))
    assert sum(containment < 1 for *_, containment in expected) > 20
    assert_same_rows(
        find_leaks(
            documents(spark, rows), benchmark(spark, items), percent=percent
        ).drop(*KEY_COLUMNS),
        expected,
    )


def test_benchmark_leaks_matches_brute_force_on_sample(spark):
    folder = sample_folder("sf0.01")
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    assert_same_rows(
        queries.benchmark_leaks(spark, folder), brute_force_contamination(rows, items)
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, "So: ONE two, three four five!"),
            (2, None),
            (2, None),
            (None, "one two three"),
        ],
    )
    benchmark_df = benchmark(spark, [(7, "one two three four five")])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        docs_df.filter("doc_id IS DISTINCT FROM 1").collect(),
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 4
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0
