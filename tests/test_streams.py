import datetime as dt
import threading

import pytest

from rosterlens.operators.scorecard import Scorecard
from rosterlens.sources import partitions
from rosterlens.sources.tables import create_local_df
from rosterlens.streaming import awards, departments, scoring
from rosterlens.streaming.replay import split_into_deliveries
from rosterlens.streaming.runner import wait_for
from rosterlens.workspace import Workspace
from tests.reports import inject_crash_once
from tests.support import assert_same_rows, collect_rows


def day(day_number):
    return dt.date(2024, 1, 1) + dt.timedelta(day_number - 1)


def append_input_rows(spark, input_dir, schema, *rows):
    create_local_df(spark, rows, schema).write.parquet(str(input_dir), mode="append")


@pytest.mark.parametrize(
    "step",
    ["materialize", "append_table", "overwrite_partitions", "rewrite_partitions"],
)
def test_latest_department_handles_late_data_and_batch_replay(
    spark, tmp_path, table_name, monkeypatch, step
):
    table = table_name("departments")

    def run_stream(*entries):
        append_input_rows(
            spark, tmp_path / "entries", departments.TIME_ENTRY_SCHEMA, *entries
        )
        departments.run_latest_department(
            spark, str(tmp_path / "entries"), table, str(tmp_path / "checkpoint")
        )

    def read_output():
        return spark.table(table).drop("bucket")

    run_stream(
        ("a", day(5), "x/1/y"),
        ("b", day(5), "x/1/y"),
        ("c", day(5), "x/1/y"),
        (None, day(5), ""),
        ("d", None, ""),
    )
    assert_same_rows(read_output(), [(name, 1, day(5), 1) for name in "abc"])
    inject_crash_once(monkeypatch, partitions, step, after=True)
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream(
            ("a", day(4), "x/2/y"), ("b", day(5), "x/1/y"), ("b", day(5), "none")
        )
    run_stream(("c", day(6), "x/3/y"))
    assert_same_rows(
        read_output(),
        [
            ("a", 1, day(5), 1),
            ("b", 1, day(5), 2),
            ("b", None, day(5), 1),
            ("c", 3, day(6), 1),
        ],
    )


def test_latest_department_rewrites_only_affected_partitions_and_rejects_new_checkpoint(
    spark, tmp_path
):
    workspace = Workspace(spark, "test")
    entries_dir = tmp_path / "entries"
    table = workspace.table("departments")

    def run_stream(checkpoint, *rows):
        append_input_rows(spark, entries_dir, departments.TIME_ENTRY_SCHEMA, *rows)
        departments.run_latest_department(
            spark, str(entries_dir), table, str(tmp_path / checkpoint)
        )
        return set(spark.table(table).inputFiles())

    files_before = run_stream("own", *((str(i), day(1), "x/1/y") for i in range(200)))
    files_after = run_stream("own", ("7", day(2), "x/3/y"))
    assert len(files_before - files_after) == 1 < len(files_before)
    assert_same_rows(
        spark.read.parquet(workspace.path("tables/departments")),
        collect_rows(spark.table(table)),
    )
    with pytest.raises(ValueError, match="not filled under the checkpoint"):
        run_stream("another", ("8", day(2), "x/3/y"))
    assert spark.table(table).count() == 200


def test_award_points_joins_late_and_out_of_order_rows(
    spark, tmp_path, table_name, monkeypatch
):
    totals_table = table_name("totals")
    identities_df = create_local_df(
        spark, [(1, 10), (2, None)], "identity_id bigint, cons_wallt_id bigint"
    )

    def run_stream(baskets, scans):
        append_input_rows(
            spark,
            tmp_path / "baskets",
            awards.BASKET_SCHEMA,
            *(
                (key, card, day(day_number), None, 5)
                for key, card, day_number in baskets
            ),
        )
        append_input_rows(
            spark,
            tmp_path / "scans",
            awards.SCAN_SCHEMA,
            *((key, day(day_number), "8727") for key, day_number in scans),
        )
        input_dirs = str(tmp_path / "baskets"), str(tmp_path / "scans")
        awards.run_award_points(
            spark,
            *input_dirs,
            identities_df,
            totals_table,
            str(tmp_path / "checkpoint"),
        )
        return spark.table(totals_table).select(
            "wallet_id", "trans_dt", "awards", "points"
        )

    assert run_stream(baskets=[(1, 1, 7), (3, 1, 7)], scans=[(2, 1)]).isEmpty()
    assert_same_rows(
        run_stream(baskets=[(4, 1, 200)], scans=[(4, 200)]), [(10, day(200), 1, 5)]
    )
    inject_crash_once(monkeypatch, awards, "overwrite_partitions", after=True)
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream(baskets=[(2, 2, 8)], scans=[(1, 14), (1, 14), (3, 15)])
    other_week_files = set(spark.table(totals_table).inputFiles())
    assert_same_rows(
        run_stream(baskets=[(1, 1, 7)], scans=[]),
        [(10, day(7), 4, 20), (None, day(8), 1, 5), (10, day(200), 1, 5)],
    )
    assert other_week_files < set(spark.table(totals_table).inputFiles())


@pytest.mark.parametrize("ratings", [0, 60_000])
def test_scoring_appends_exactly_once_across_restarts(
    spark, tmp_path, table_name, ratings
):
    model_path = str(tmp_path / "model.json")
    table = table_name("scores")
    performance = (
        spark.range(ratings).selectExpr("string(id) AS level", "1D AS value")
        if ratings
        else {}
    )
    Scorecard(
        0.0, {"potential_level": {"High Potential": 1000.0}, "performance": performance}
    ).save(spark, model_path)

    def run_stream():
        scoring.run_cohort_scoring(
            spark,
            str(tmp_path / "rows"),
            model_path,
            table,
            str(tmp_path / "checkpoint"),
        )

    run_stream()
    append_input_rows(
        spark,
        tmp_path / "rows",
        scoring.PAY_ROUND_SCHEMA,
        (1, 7, None, None, 4),
        (2, None, None, None, 4),
    )
    run_stream()
    run_stream()
    append_input_rows(
        spark, tmp_path / "rows", scoring.PAY_ROUND_SCHEMA, (3, 7, None, None, 9)
    )
    run_stream()
    assert_same_rows(spark.table(table), [(1, 7, 1.0, 1), (3, 7, 0.5, 0)])
    with pytest.raises(ValueError, match="not filled under the checkpoint"):
        scoring.run_cohort_scoring(
            spark, str(tmp_path / "rows"), model_path, table, str(tmp_path / "another")
        )


@pytest.mark.parametrize("microseconds", [[], [5, 5, 5], list(range(30))])
def test_deliveries_contain_each_row_once_in_arrival_order(spark, microseconds):
    timestamps = [
        (dt.datetime(2024, 3, 10, 2, 30, 0, microsecond),)
        for microsecond in microseconds
    ]
    batches = [
        sorted(collect_rows(batch_df))
        for batch_df in split_into_deliveries(
            create_local_df(spark, timestamps, "at timestamp_ntz"), "at"
        )
    ]
    assert (
        len(batches) == 3 and [row for batch in batches for row in batch] == timestamps
    )


def test_wait_for_returns_on_file_arrival_and_times_out_otherwise(tmp_path):
    report_path = tmp_path / "report.csv"
    with pytest.raises(TimeoutError, match="no report within"):
        wait_for(report_path.exists, "report", limit_seconds=0.2, poll_seconds=0.05)
    threading.Timer(0.2, report_path.touch).start()
    wait_for(report_path.exists, "report", limit_seconds=30, poll_seconds=0.05)
