import datetime as dt
import json
from functools import partial

import pytest

from rosterlens.plans.headcount import history, report_files, weekly
from rosterlens.plans.headcount.report_files import (
    validate_reports,
    parse_reports,
    list_pending_reports,
)
from rosterlens.plans.headcount.weekly import HeadcountTables, run_weekly_load
from rosterlens.sources import csv_blocks, folders, partitions
from rosterlens.sources.tables import create_local_df
from rosterlens.streaming import reports as report_streams
from rosterlens.streaming.reports import (
    run_history_ingest,
    run_report_preparation,
    run_snapshot_refresh,
)
from tests.plain_readers import REPORT_COLUMNS, parse_csv_records
from tests.reports import (
    BANNER,
    RECORD,
    Stop,
    list_relative_paths,
    write_files,
    report,
    inject_crash_once,
)
from tests.support import assert_same_rows

TODAY = dt.date(2024, 1, 27)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing area"


@pytest.fixture
def tables(spark, table_name):
    names = HeadcountTables(
        *map(table_name, ("history", "snapshot", "timekeeping", "calendar"))
    )
    timekeeping_df = create_local_df(
        spark,
        [("1", TODAY, "a/400 Freezer/b")],
        "emple_id string, appl_dt date, bus_strc_path_desc string",
    )
    timekeeping_df.createTempView(names.timekeeping)
    calendar_df = create_local_df(
        spark, [(TODAY, 2024, 4)], "cal_dt date, yr_num bigint, wk_of_yr_num bigint"
    )
    calendar_df.createTempView(names.calendar)
    return names


def employees(spark, table):
    return sorted(int(row.employee_id) for row in spark.table(table).collect())


def test_validation_reports_each_error_without_exposing_pii(spark, landing):
    columns = list(RECORD)
    bad_date = report(1, 2, **{"Hire Date": "2021-02-30"})
    # Synthetic edge-case and malformed files.
    cases = {
        "reordered.csv": (report(1, 1, header=columns[::-1]), "ok", 2, None),
        "_header only.csv": (report(), "ok", 0, None),
        "no date.csv": (report(1, date="N/A"), "ok", 1, None),
        "empty.csv": (b"", "bad_header", None, "there is no header"),
        "no worker.csv": (
            report(1, header=columns[:1] + columns[2:]),
            "bad_header",
            None,
            "lacks Worker",
        ),
        "no id.csv": (
            report(1, header=columns[1:]),
            "bad_header",
            None,
            "lacks employee_id",
        ),
        "clash.csv": (
            report(1, header=[*columns, "On-Leave"]),
            "bad_header",
            None,
            "unknown or repeated",
        ),
        "short banner.csv": (
            report(1, 2, banner=BANNER.split("\n", 1)[1]),
            "bad_header",
            None,
            "lacks Worker",
        ),
        "shifted.csv": (
            bad_date + b"3,extra,Private,Private\r\n",
            "bad_record",
            None,
            "record 3 ",
        ),
        "latin.csv": (report(1) + b"\xe9\n", "bad_record", None, "UTF-8"),
        "bad date.csv": (
            bad_date,
            "bad_date",
            None,
            "record 1: hire_date is not a valid date",
        ),
    }
    write_files(
        landing,
        {name: case[0] for name, case in cases.items()}
        | {"a.csv.tmp": b"", "Processed/b.csv": b"", "c.CSV": b""},
    )
    records_df = parse_reports(spark, list_pending_reports(spark, str(landing)))
    validation_results = validate_reports(records_df).collect()
    actual = {
        row.src_file_nm: (row.status, row.record_count) for row in validation_results
    }
    assert actual == {name: case[1:3] for name, case in cases.items()}
    for row in validation_results:
        assert (
            row.reason is None
            if row.status == "ok"
            else cases[row.src_file_nm][3] in row.reason
        )
    assert "private" not in str(records_df.collect() + validation_results).lower()


def test_weekly_run_loads_refreshes_and_archives(spark, landing, tables):
    input_files = {
        "new (v2+) 100%.csv": report(1, 2, 2),
        "late.csv": report(3, date="2024-01-20"),
        "bad.csv": report(4, date="soon"),
    }
    write_files(
        landing,
        input_files | {"Processed/late.csv": b"earlier", "upload.csv.tmp": report(5)},
    )
    snapshot_df = run_weekly_load(spark, str(landing), tables, TODAY)

    assert_same_rows(
        snapshot_df.select("employee_id", "week", "category"),
        [("1", 4, "Frozen"), ("2", 4, "Not applicable")],
    )
    assert employees(spark, tables.history) == [1, 2, 2, 3]
    history_row = spark.table(tables.history).filter("employee_id = '1'").first()
    assert history_row.src_file_nm == "new (v2+) 100%.csv"
    assert (history_row.job_profile, history_row.location) == (
        RECORD["Job Profile"],
        " Yard ",
    )
    assert list_relative_paths(landing) == [
        "Processed/late (2).csv",
        "Processed/late.csv",
        "Processed/new (v2+) 100%.csv",
        "Rejected/bad.csv",
        "Rejected/bad.csv.reason.txt",
        "upload.csv.tmp",
    ]
    assert (landing / "Processed/late.csv").read_bytes() == b"earlier"
    assert (landing / "Processed/late (2).csv").read_bytes() == input_files["late.csv"]

    write_files(
        landing,
        {"late.csv": input_files["late.csv"], "new (v2+) 100%.csv": report(2, 6)},
    )
    run_weekly_load(spark, str(landing), tables, TODAY)
    assert employees(spark, tables.history) == [1, 2, 2, 2, 3, 6]
    assert employees(spark, tables.snapshot) == [1, 2, 6]


def test_weekly_run_without_files_creates_empty_tables(spark, landing, tables):
    assert (
        run_weekly_load(spark, str(landing), tables, TODAY).isEmpty()
        and spark.table(tables.history).isEmpty()
    )


@pytest.mark.parametrize(
    ("module", "step", "after"),
    [
        (history, "add_to_history", False),
        (history, "add_to_history", True),
        (weekly, "refresh_snapshot", True),
    ],
)
def test_rerun_after_crash_matches_clean_run(
    spark, landing, tables, monkeypatch, module, step, after
):
    write_files(landing, {"a.csv": report(1, 1), "b.csv": report(2, date="")})
    inject_crash_once(monkeypatch, module, step, after)
    with pytest.raises(Stop):
        run_weekly_load(spark, str(landing), tables, TODAY)
    assert list_relative_paths(landing) == ["a.csv", "b.csv"]

    write_files(landing, {"c.csv": report(3)})
    run_weekly_load(spark, str(landing), tables, TODAY)
    assert (employees(spark, tables.history), employees(spark, tables.snapshot)) == (
        [1, 1, 2, 3],
        [1, 3],
    )
    assert list_relative_paths(landing) == [
        "Processed/a.csv",
        "Processed/b.csv",
        "Processed/c.csv",
    ]
    assert spark.table(history.load_log_table_name(tables.history)).count() == 3


def test_rerun_completes_partially_committed_append(
    spark, landing, tables, monkeypatch
):
    write_files(landing, {"a.csv": report(1, 1, 1, 2)})
    original_append = history.add_to_history
    with monkeypatch.context() as patch:
        patch.setattr(
            history,
            "add_to_history",
            lambda df, table: original_append(
                df.orderBy("employee_id").limit(2), table
            ),
        )
        history.append_reports(
            spark, list_pending_reports(spark, str(landing)), tables.history
        )
    assert employees(spark, tables.history) == [1, 1]
    run_weekly_load(spark, str(landing), tables, TODAY)
    assert employees(spark, tables.history) == [1, 1, 1, 2]


def test_merge_replaces_by_file_name_across_partitions_and_recovers_from_crash(
    spark, landing, tables, monkeypatch
):
    batch = {
        "moved.csv": report(1, date="2024-01-06"),
        "emptied.csv": report(2, date=""),
        "refused.csv": report(3, 3),
    }
    write_files(landing, batch | {"other.csv": report(4, date="2024-01-13")})
    run_weekly_load(spark, str(landing), tables, TODAY, replace_redelivered=True)
    write_files(
        landing,
        {
            "moved.csv": report(5, date="2024-01-13"),
            "emptied.csv": report(),
            "refused.csv": b"",
            "new.csv": report(6),
        },
    )
    pending_files = list_pending_reports(spark, str(landing))

    def truncate_partition_and_crash(df, table, _partition_by):
        spark.sql(
            f"TRUNCATE TABLE {table} PARTITION (report_effective_date = '2024-01-13')"
        )
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(partitions, "overwrite_partitions", truncate_partition_and_crash)
        history.merge_reports(spark, pending_files, tables.history)

    for _ in range(2):
        history.merge_reports(spark, pending_files, tables.history)
        assert employees(spark, tables.history) == [3, 3, 4, 5, 6]
    write_files(
        landing / "next",
        {"x.csv": report(7, date="2024-01-06"), "y.csv": report(8, date="")},
    )
    history.append_reports(
        spark, list_pending_reports(spark, str(landing / "next")), tables.history
    )
    assert employees(spark, tables.history) == [3, 3, 4, 5, 6, 7, 8]
    parquet_df = spark.read.parquet(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/{tables.history}"
    )
    assert_same_rows(parquet_df, spark.table(tables.history).collect())


def test_large_report_with_bare_quote_loads_all_records(spark, landing, tables):
    content = report(*range(12_000)).replace(b" Yard ", b'48" gate', 1)
    write_files(
        landing, {"large.csv": content, "unclosed.csv": content + b'"never closed\n'}
    )
    history_df = history.ingest_reports(spark, str(landing), tables.history)
    assert len(content) > csv_blocks.BLOCK_BYTES and employees(
        spark, tables.history
    ) == list(range(12_000))
    assert history_df.filter("employee_id = '0'").first().location == '48" gate'
    assert "well-formed" in (landing / "Rejected/unclosed.csv.reason.txt").read_text()


def test_custom_schema_is_enforced_and_supports_adding_columns(
    spark, landing, tables, tmp_path
):
    column_types = {
        "employee_id": "INTEGER",
        "report_effective_date": "DATE",
        "hire_date": "DATE",
    }
    fields = [
        {"name": name, "type": column_types.get(name, "STRING")}
        for name in REPORT_COLUMNS
    ]
    fields[1]["mode"] = "REQUIRED"

    def run_load(files, *extra_fields):
        (tmp_path / "schema.json").write_text(json.dumps([*fields, *extra_fields]))
        write_files(landing, files)
        return run_weekly_load(
            spark,
            str(landing),
            tables,
            TODAY,
            schema_path=str(tmp_path / "schema.json"),
        )

    report_with_city = report(1, header=[*RECORD, "City"], City="Ajax")
    invalid_files = {
        "newer.csv": report_with_city,
        "undated.csv": report(3, date="NA"),
        "no date.csv": report(4, header=list(RECORD)[1::2]),
    }
    invalid_files |= {
        f"id {i}.csv": report(invalid_id)
        for i, invalid_id in enumerate(["7.0", " 7", "9" * 19])
    }
    run_load(
        invalid_files
        | {
            "older.csv": report(
                "+2", header=[column for column in RECORD if column != "Location"]
            )
        }
    )
    assert {path.name for path in (landing / "Rejected").glob("*.csv")} == set(
        invalid_files
    )

    snapshot_df = run_load(
        {"newer.csv": report_with_city}, {"name": "city", "type": "STRING"}
    )
    assert_same_rows(
        snapshot_df.select("employee_id", "category"),
        [("1", "Frozen"), ("2", "Not applicable")],
    )
    history_df = spark.table(tables.history).select("employee_id", "location", "city")
    assert_same_rows(history_df, [(1, " Yard ", "Ajax"), (2, None, None)])


def test_backlog_and_hidden_files_are_loaded_in_batches(
    spark, landing, tables, tmp_path, monkeypatch
):
    batch_sizes = []

    def parse_reports_spy(spark, files, layout):
        batch_sizes.append(len(files))
        return parse_reports(spark, files, layout)

    monkeypatch.setattr(history, "parse_reports", parse_reports_spy)
    write_files(landing, {f"_{i}.csv": report(i) for i in range(3)})
    run_history_ingest(
        spark,
        str(landing),
        tables.history,
        str(tmp_path / "checkpoint"),
        files_per_batch=2,
    )
    monkeypatch.setattr(history, "in_batches", partial(folders.in_batches, size=2))
    write_files(landing, {f"{i}.csv": report(i) for i in range(3, 6)})
    run_weekly_load(spark, str(landing), tables, TODAY)
    assert batch_sizes == [2, 1, 2, 1] and employees(spark, tables.history) == list(
        range(6)
    )
    assert list_pending_reports(spark, str(landing)) == []


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(
        report_files,
        "read_csv_blocks",
        lambda *args: csv_blocks.read_csv_blocks(*args, block_bytes=2_000),
    )


def test_malformed_record_in_any_block_rejects_entire_file(
    spark, landing, tables, small_blocks
):
    write_files(
        landing,
        {
            "large.csv": report(*range(100)),
            "spoilt.csv": report(*range(100, 200)) + b"short,record\n",
        },
    )
    run_weekly_load(spark, str(landing), tables, TODAY)
    assert employees(spark, tables.history) == list(range(100))
    assert (
        (landing / "Rejected/spoilt.csv.reason.txt")
        .read_text()
        .startswith("record 101 ")
    )


def test_stream_loads_each_file_once_across_restarts_and_reused_names(
    spark, landing, tables, tmp_path, monkeypatch
):
    def run_stream():
        run_history_ingest(
            spark,
            str(landing),
            tables.history,
            str(tmp_path / "checkpoint"),
            files_per_batch=2,
        )

    write_files(landing, {"a [1] 100%25.csv": report(1, 1), "b 10:30.csv": report(1)})
    write_files(landing, {"fixed.csv": report(2, date="soon"), "empty.csv": b""})
    inject_crash_once(monkeypatch, report_streams, "archive_reports", after=True)
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream()
    run_stream()
    assert employees(spark, tables.history) == [1, 1, 1]

    write_files(landing, {"fixed.csv": report(2), "_hidden.csv": report(3)})
    run_stream()
    assert employees(spark, tables.history) == [1, 1, 1, 2, 3]
    assert list_pending_reports(spark, str(landing)) == []
    assert {"Rejected/empty.csv", "Rejected/fixed.csv", "Processed/fixed.csv"} <= set(
        list_relative_paths(landing)
    )


def test_stream_recovers_from_crash_before_snapshot_refresh(
    spark, landing, tables, tmp_path, monkeypatch
):
    def run_stream():
        run_snapshot_refresh(
            spark, str(landing), tables, str(tmp_path / "checkpoint"), TODAY
        )
        return employees(spark, tables.snapshot)

    write_files(landing, {"old.csv": report(1, date="2024-01-20")})
    assert run_stream() == [1]
    write_files(landing, {"new.csv": report(2)})
    inject_crash_once(monkeypatch, report_streams, "refresh_snapshot", after=False)
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream()
    write_files(landing, {"late.csv": report(3, date="2024-01-20")})
    assert run_stream() == [2]
    assert employees(spark, tables.history) == [1, 2, 3]


def test_reports_are_prepared_once_and_left_in_place(
    spark, landing, tmp_path, table_name, monkeypatch, small_blocks
):
    output_dir = tmp_path / "prepared"
    log = table_name("log")

    def run_stream():
        run_report_preparation(
            spark,
            str(landing),
            str(output_dir),
            log,
            str(tmp_path / "checkpoint"),
            wait_seconds=0,
        )

    with pytest.raises(TimeoutError):
        run_stream()
    initial_files = {
        "a,b.csv": report(1, date="soon"),
        "clash.csv": report(1, header=[*RECORD, "Src File Nm"]),
        "none.csv": report(),
        "short banner.csv": report(1, 2, banner=BANNER.split("\n", 1)[1]),
    }
    write_files(landing, initial_files)
    inject_crash_once(monkeypatch, report_streams, "append_table", after=True)
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream()
    first_output = (output_dir / "a,b.csv/part-00000.csv").read_bytes()
    new_files = {
        "_large.csv": report(*range(30)),
        "_large.part-00001.csv": report(1),
        "short banner.csv": report(1),
    }
    write_files(landing, new_files)
    run_stream()
    with pytest.raises(TimeoutError):
        run_stream()

    assert (
        output_dir / "a,b.csv/part-00000.csv"
    ).read_bytes() == first_output and b"Private" not in first_output
    header, (record,) = parse_csv_records(first_output)
    row = dict(zip(header, record, strict=True))
    assert header == [*REPORT_COLUMNS, "rec_cre_tms", "src_file_nm"]
    assert (row["job_profile"], row["store_support_colleague"]) == (
        RECORD["Job Profile"],
        "",
    )
    assert row["src_file_nm"] == "a,b.csv"
    parts = [
        parse_csv_records(path.read_bytes())
        for path in sorted(output_dir.glob("_large.csv/*"))
    ]
    assert len(parts) > 1 and [
        int(record[0]) for _, records in parts for record in records
    ] == list(range(30))
    assert not (output_dir / "clash.csv").exists()
    assert parse_csv_records((output_dir / "none.csv/part-00000.csv").read_bytes()) == (
        header,
        [],
    )
    assert_same_rows(
        spark.table(log)
        .filter("reason IS NULL")
        .select("src_file_nm", "record_count", "missing_cells"),
        [("none.csv", 0, 0), ("_large.csv", 30, 90)]
        + [
            (name, 1, 3)
            for name in ("a,b.csv", "_large.part-00001.csv", "short banner.csv")
        ],
    )
    assert spark.table(log).filter("reason IS NOT NULL").count() == 2
    assert "private" not in str(spark.table(log).collect()).lower()
    assert all(
        (landing / name).read_bytes() == content
        for name, content in (initial_files | new_files).items()
    )
