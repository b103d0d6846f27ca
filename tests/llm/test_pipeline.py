import random

import corpus_pipeline
from rosterlens.sources.tables import create_local_df, read_table
from rosterlens.workspace import materialize
from tests.llm.corpora import documents, apply_random_edits, generate_text


def write_data_folder(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    docs_df = documents(spark, doc_rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The insult and the credential are synthetic test data.
    rng = random.Random(4)
    texts, benchmark_text = [
        generate_text(rng, 120) for _ in range(100)
    ], generate_text(rng, 20)
    texts[80:] = [text + " you grumbler" for text in texts[80:]]
    texts += [
        texts[0],
        apply_random_edits(rng, texts[1], 1),
        f"{generate_text(rng, 20_000)} {benchmark_text}",
        "my token = 'abcdefgh' é",
    ]
    rows = [(i, text, ("web", "books", None)[i % 3]) for i, text in enumerate(texts)]
    rows += [
        rows[5],
        (200, None, "web"),
        (201, "", None),
        (None, generate_text(rng, 9), "web"),
    ]
    labels = [(i, int(i >= 80)) for i in range(10, 95)] + [(None, 1), (3, None)]
    data_dir = write_data_folder(
        spark, tmp_path, rows, labels, [(1, benchmark_text), (None, None)]
    )

    docs_df = read_table(spark, data_dir, "documents")
    expected_dtypes, expected_ids = docs_df.dtypes, [row[0] for row in rows]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(80, 100), [100, 101], [102], []]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids = [doc_id for doc_id in expected_ids if doc_id not in removed_ids]
        assert docs_df.dtypes == expected_dtypes and sorted(
            str(row.doc_id) for row in docs_df.collect()
        ) == sorted(map(str, expected_ids))
    assert docs_df.filter("doc_id = 103").select("text", "n_chars").collect() == [
        ("my [REDACTED]' é", 16)
    ]

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in mixed_rows} < set(expected_ids) - {200, 201}
    source_counts = {
        source: sum(row.source == source for row in mixed_rows)
        for source in ("books", "web", None)
    }
    assert source_counts["books"] > 2 * source_counts["web"] > 3 * source_counts[
        None
    ] > 0 and {row.epoch for row in mixed_rows} == {0, 1}


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
