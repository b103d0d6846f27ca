import json
import shutil

import pytest

from rosterlens.cli import get_available_queries, main
from rosterlens.plans.attrition.study import REQUIRED_COLUMNS
from rosterlens.plans.pay.cohort import past_cohort
from rosterlens.sources.csv_files import write_csv
from rosterlens.sources.workbooks import write_workbooks
from tests.plain_readers import parse_csv_records, read_landing_files
from tests.reports import list_relative_paths, write_files, report
from tests.support import assert_same_rows, collect_rows, sample_folder


def source(table):
    return f"{sample_folder('sf0.001')}/{table}.parquet"


def run(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_list_describes_every_query(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(get_available_queries())
    assert "weekly_headcount" in get_available_queries() and all(
        line.endswith(".") for line in lines
    )


def test_query_uses_today_option_and_writes_csv(spark, tmp_path):
    run(
        "query",
        "recent_year_turnover",
        data=sample_folder("sf0.001"),
        today="2022-06-30",
        csv=tmp_path,
    )
    years = [
        record[0]
        for path in tmp_path.iterdir()
        for record in parse_csv_records(path.read_bytes())[1]
    ]
    assert sorted(years) == ["2020", "2021", "2022"]


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "no_such_report", data="anywhere")
    assert "invalid choice" in capsys.readouterr().err


def test_headcount_jobs_run_end_to_end(spark, tmp_path, table_name):
    landing = tmp_path / "landing"
    history = table_name("history")
    inputs = {
        "history": history,
        "timekeeping": source("timekeeping"),
        "calendar": source("fiscal_calendar"),
    }
    write_files(landing, {"a.csv": report(1, 2)})
    run(
        "prepare-reports",
        landing=landing,
        prepared=tmp_path / "out",
        log=table_name("log"),
        checkpoint=tmp_path / "one",
    )
    run("weekly-load", landing=landing, snapshot=table_name("latest"), **inputs)
    write_files(landing, {"b.csv": report(3)})
    run(
        "follow-reports",
        landing=landing,
        snapshot=table_name("latest"),
        checkpoint=tmp_path / "two",
        **inputs,
    )
    run("backfill", snapshots=table_name("weeks"), weeks="2024-01-27", **inputs)
    staff_inputs = {
        "colleagues": source("colleagues"),
        "divisions": source("cost_centers"),
    }
    run("talent-metrics", history=history, prefix=table_name("talent_"), **staff_inputs)
    assert (tmp_path / "out" / "a.csv").exists()
    row_counts = [
        spark.table(table_name(name)).count()
        for name in ("history", "latest", "weeks", "talent_all")
    ]
    assert row_counts == [3, 3, 3, 2]


def test_batch_and_streaming_jobs_populate_output_tables(spark, tmp_path, table_name):
    def stage_stream_input(table):
        (tmp_path / table).mkdir()
        shutil.copyfile(source(table), tmp_path / table / "first.parquet")
        return tmp_path / table

    def get_sink_options(name):
        return {
            "table": table_name(name),
            "checkpoint": tmp_path / "checkpoints" / name,
        }

    for folder in ("extracts", "adjustments"):
        write_files(
            tmp_path / folder, read_landing_files(sample_folder("sf0.001"), folder)
        )
    run("extracts", landing=tmp_path / "extracts", table=table_name("extracts"))
    run("pay-reviews", landing=tmp_path / "adjustments", table=table_name("reviews"))
    sales = {name: source(name) for name in ("baskets", "scans", "identities")}
    run(
        "award-export",
        **sales,
        cards=source("employee_cards"),
        destination=table_name("export"),
        today="2024-01-27",
    )
    adjustments = {
        "past": source("past_adjustments"),
        "current": source("current_adjustments"),
    }
    run(
        "attrition-study",
        **adjustments,
        colleagues=source("colleagues"),
        subsidiary=source("subsidiary_roster"),
        output=tmp_path,
    )
    run(
        "follow-scores",
        arrivals=stage_stream_input("current_adjustments"),
        model=tmp_path / "attrition_model.json",
        **get_sink_options("scores"),
    )
    run(
        "follow-departments",
        entries=stage_stream_input("timekeeping"),
        **get_sink_options("departments"),
    )
    run(
        "follow-awards",
        baskets=stage_stream_input("baskets"),
        scans=stage_stream_input("scans"),
        identities=sales["identities"],
        **get_sink_options("points"),
    )
    for name in ("extracts", "reviews", "export", "scores", "departments", "points"):
        assert not spark.table(table_name(name)).isEmpty()


def test_check_reports_does_not_move_files(spark, tmp_path, table_name):
    write_files(tmp_path, {"a.csv": report(1, 2), "b.csv": b"", "c.csv.tmp": b"x"})
    run("check-reports", landing=tmp_path, table=table_name("findings"))
    assert_same_rows(
        spark.table(table_name("findings")).select(
            "place", "file_name", "status", "record_count"
        ),
        [
            (1, "a.csv", "ok", 2),
            (2, "b.csv", "bad_header", None),
            (3, "c.csv.tmp", "not_a_report", None),
        ],
    )
    assert list_relative_paths(tmp_path) == ["a.csv", "b.csv", "c.csv.tmp"]


def test_loaded_csv_table_can_be_copied_and_sampled(spark, tmp_path, table_name):
    fields = [{"name": "id", "type": "INTEGER"}, {"name": "trans_dt", "type": "DATE"}]
    write_files(
        tmp_path,
        {
            "schema.json": json.dumps(fields).encode(),
            "a.csv": b"id,trans_dt\n1,2024-01-01\n2,2024-01-02\n",
        },
    )
    run(
        "load-csv",
        folder=tmp_path,
        schema=tmp_path / "schema.json",
        table=table_name("loaded"),
    )
    run("copy-table", source=table_name("loaded"), destination=table_name("copy"))
    run("check-access", table_name("copy"), prefix="sample_", today="2024-01-02")
    assert [
        row.id for row in spark.table(f"sample_{table_name('copy')}").collect()
    ] == [2]


def test_cohort_from_imported_files_matches_source_tables(spark, tmp_path, table_name):
    declared_types = {
        "bigint": "INTEGER",
        "int": "INTEGER",
        "double": "FLOAT",
        "string": "STRING",
        "date": "DATE",
    }

    def round_trip(table, file_format):
        df = spark.read.parquet(source(table)).select(*REQUIRED_COLUMNS[table])
        fields = [
            {"name": name, "type": declared_types[dtype], "header": f"The {name}"}
            for name, dtype in df.dtypes
        ]
        export_df = df.toDF(*(field["header"] for field in fields))
        folder = tmp_path / table
        if file_format == "csv":
            write_csv(export_df.orderBy("The row_no"), str(folder))
        else:
            write_workbooks(
                export_df, str(folder), order=["The row_no"], rows_per_sheet=100
            )
        (folder / "schema.json").write_text(json.dumps(fields[1:]))
        run(
            "import-files",
            folder=folder,
            format=file_format,
            schema=folder / "schema.json",
            table=table_name(table),
        )
        return df, spark.table(table_name(table))

    original, imported = zip(
        round_trip("past_adjustments", "xlsx"), round_trip("colleagues", "csv")
    )
    assert_same_rows(
        past_cohort(*imported).drop("row_no"),
        collect_rows(past_cohort(*original).drop("row_no")),
    )


def test_import_reports_problems_and_preserves_table_on_failure(
    spark, tmp_path, table_name, caplog
):
    def import_pay(folder, **field_options):
        (tmp_path / "schema.json").write_text(
            json.dumps([{"name": "pay", "type": "FLOAT", **field_options}])
        )
        run(
            "import-files",
            folder=tmp_path / folder,
            format="csv",
            schema=tmp_path / "schema.json",
            table=table,
        )

    table = table_name("pay")
    write_files(tmp_path / "files", {"a.csv": b"Base Pay\n1.5\nNA\n"})
    import_pay("files", header="Base Pya")
    assert "no row has a value for pay" in caplog.text
    with pytest.raises(ValueError, match="required column pay is empty in 1 rows"):
        import_pay("files", header="Base Pay", mode="REQUIRED")
    with pytest.raises(SystemExit, match="holds no .csv file"):
        import_pay("flies")
    assert collect_rows(spark.table(table).orderBy("row_no")) == [(1, None), (2, None)]
