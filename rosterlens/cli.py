"""The command line: one subcommand for each scheduled job, and ``query`` for the reports."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rosterlens.plans.attrition.study import run_study
from rosterlens.plans.factors.publication import run_factor_study
from rosterlens.plans.headcount.report_files import (
    read_report_layout,
    validate_reports,
    build_manifest,
    parse_reports,
    list_pending_reports,
)
from rosterlens.plans.headcount.snapshot import backfill_snapshots
from rosterlens.plans.headcount.talent import build_talent_metrics
from rosterlens.plans.headcount.weekly import HeadcountTables, run_weekly_load
from rosterlens.plans.loyalty.export import run_daily_export
from rosterlens.plans.pay.cohort import PAST_ROUND_START
from rosterlens.plans.staff.files import (
    import_rows,
    load_extracts,
    load_inferred_workbooks,
    load_pay_reviews,
)
from rosterlens.session import start_session
from rosterlens.sources import copies, csv_files
from rosterlens.sources.folders import files_to_df
from rosterlens.sources.schemas import read_schema
from rosterlens.sources.storage import list_files
from rosterlens.sources.tables import append_table, read_source, replace_table
from rosterlens.sources.workbooks import write_workbooks
from rosterlens.streaming.awards import run_award_points
from rosterlens.streaming.departments import run_latest_department
from rosterlens.streaming.reports import (
    WAIT_TIMEOUT_SECONDS,
    run_report_preparation,
    run_snapshot_refresh,
)
from rosterlens.streaming.scoring import run_cohort_scoring

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans.headcount",
    "plans.loyalty",
    "plans.staff",
    "plans.quality",
    "plans.factors",
    "plans.pay",
    "plans.attrition",
    "streaming",
)

# What the options of the jobs take.
INPUT_HELP = "a catalog table, or a Parquet location if it has a slash"
TABLE = "a catalog table that the job writes"
FOLDER_HELP = "a folder on shared storage"
SCHEMA_HELP = "a JSON file that lists the fields with name, type and mode"


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """A module's own public functions that take a session and a data folder, by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """The queries of all packages, by name."""
    modules = [
        importlib.import_module(f"rosterlens.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in discover_queries(module).items()
    }


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a data folder, and show or store its result."""
    function = get_available_queries()[args.name]
    dated = args.today and "today" in inspect.signature(function).parameters
    result = function(spark, args.data, **({"today": args.today} if dated else {}))
    if args.csv:
        csv_files.write_csv(result, args.csv)
    elif args.xlsx:
        write_workbooks(result, args.xlsx)
    elif args.table:
        replace_table(result, args.table)
    else:
        result.show(args.rows, truncate=False)


def check_reports(spark: SparkSession, args: Namespace) -> None:
    """List the files in the headcount landing folder and say which reports would load. Nothing is moved."""
    reports = parse_reports(
        spark,
        list_pending_reports(spark, args.landing),
        read_report_layout(spark, args.schema),
    )
    findings = validate_reports(reports).selectExpr(
        "src_file_nm AS file_name", "status", "record_count", "reason"
    )
    listed = build_manifest(files_to_df(spark, list_files(spark, args.landing)))
    checked = listed.join(findings, "file_name", "left").fillna(
        {"status": "not_a_report"}
    )
    replace_table(checked, args.table).groupBy("status").count().show()


def weekly_load(spark: SparkSession, args: Namespace) -> None:
    """Load the landed headcount reports, rebuild the snapshot and archive the files."""
    run_weekly_load(
        spark,
        args.landing,
        _headcount_tables(args),
        args.today,
        args.replace_redelivered,
        args.schema,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Store the headcount snapshots of past weeks."""
    backfill_snapshots(
        *_read_inputs(spark, args.history, args.timekeeping, args.calendar),
        args.snapshots,
        args.weeks,
    )


def talent_metrics(spark: SparkSession, args: Namespace) -> None:
    """Build the talent metrics of each division, then the combined table."""
    build_talent_metrics(
        *_read_inputs(spark, args.history, args.colleagues, args.divisions), args.prefix
    )


def award_export(spark: SparkSession, args: Namespace) -> None:
    """Replace payroll's table of the trailing week's award points."""
    inputs = _read_inputs(spark, args.baskets, args.scans, args.identities, args.cards)
    run_daily_export(*inputs, args.destination, args.today)


def attrition_study(spark: SparkSession, args: Namespace) -> None:
    """Train the attrition model and publish all scores and reports."""
    inputs = _read_inputs(
        spark, args.past, args.colleagues, args.current, args.subsidiary
    )
    run_study(*inputs, args.output, args.leavers_since).show(truncate=False)


def factor_study(spark: SparkSession, args: Namespace) -> None:
    """Publish the tables on what drives attrition, and show their overview."""
    run_factor_study(read_source(spark, args.colleagues), args.today, args.output).show(
        truncate=False
    )


def extracts(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of demographic CSV extracts."""
    load_extracts(spark, _require_input_files(spark, args.landing, "csv"), args.table)


def pay_reviews(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of pay-review workbooks."""
    load_pay_reviews(
        spark, _require_input_files(spark, args.landing, "xlsx"), args.table
    )


def import_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of workbooks under their own headers, and show the types that were inferred."""
    for column in load_inferred_workbooks(
        spark, _require_input_files(spark, args.folder, "xlsx"), args.table
    ):
        print(f"{column.name}: {column.inferred_type}")


def import_files(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of workbooks or CSV extracts into an input table of the attrition study."""
    folder = _require_input_files(spark, args.folder, args.format)
    import_rows(spark, folder, args.format, read_schema(spark, args.schema), args.table)


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Append a folder of CSV files to a table, or nothing if any record does not fit the declared schema."""
    append_table(
        csv_files.load_csv(spark, args.folder, read_schema(spark, args.schema)),
        args.table,
    )


def copy_table(spark: SparkSession, args: Namespace) -> None:
    """Create or replace a table as a full copy of another."""
    copies.copy_table(spark, args.source, args.destination)


def check_access(spark: SparkSession, args: Namespace) -> None:
    """Prove that catalog tables can be read by copying a few rows of each."""
    sources = {name.replace(".", "_"): spark.table(name) for name in args.tables}
    copies.copy_samples(sources, args.prefix, args.today, args.rows)


def prepare_reports(spark: SparkSession, args: Namespace) -> None:
    """Wait for headcount reports and write a shareable copy of each new one."""
    run_report_preparation(
        spark, args.landing, args.prepared, args.log, args.checkpoint, args.wait_seconds
    )


def follow_reports(spark: SparkSession, args: Namespace) -> None:
    """Load newly landed headcount reports in batches, rebuilding the snapshot after each."""
    layout = read_report_layout(spark, args.schema)
    run_snapshot_refresh(
        spark,
        args.landing,
        _headcount_tables(args),
        args.checkpoint,
        args.today,
        layout=layout,
    )


def follow_departments(spark: SparkSession, args: Namespace) -> None:
    """Apply new time entries to the table of each employee's latest department."""
    run_latest_department(spark, args.entries, args.table, args.checkpoint)


def follow_awards(spark: SparkSession, args: Namespace) -> None:
    """Apply new baskets and scans to the daily award points per wallet."""
    run_award_points(
        spark,
        args.baskets,
        args.scans,
        read_source(spark, args.identities),
        args.table,
        args.checkpoint,
    )


def follow_scores(spark: SparkSession, args: Namespace) -> None:
    """Score newly arrived pay-round rows with a saved attrition model."""
    run_cohort_scoring(spark, args.arrivals, args.model, args.table, args.checkpoint)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="rosterlens", description="Workforce analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="Name and describe the queries.")
    date = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add(
        job: Callable[[SparkSession, Namespace], None], **required: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name, meaning in required.items():
            command.add_argument(f"--{name}", required=True, help=meaning)
        return command

    def add_dated(
        job: Callable[[SparkSession, Namespace], None], **required: str
    ) -> argparse.ArgumentParser:
        command = add(job, **required)
        command.add_argument(
            "--today", default=dt.date.today(), help="default: the current date", **date
        )
        return command

    command = add(query, data="the folder that holds the tables as <name>.parquet")
    command.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="NAME",
        help="see 'rosterlens list'",
    )
    command.add_argument(
        "--today", help="default: the day on which the data folder was exported", **date
    )
    output = command.add_mutually_exclusive_group()
    output.add_argument("--csv", help="write CSV files into this folder")
    output.add_argument("--xlsx", help="write workbooks into this folder")
    output.add_argument("--table", help="create or replace this catalog table")
    output.add_argument("--rows", type=int, default=20, help="show this many rows")

    headcount = {
        "landing": FOLDER_HELP,
        "history": TABLE,
        "snapshot": TABLE,
        "timekeeping": INPUT_HELP,
        "calendar": INPUT_HELP,
    }
    own_schema = f"{SCHEMA_HELP}; default: the sixteen standard columns"
    add(check_reports, landing=FOLDER_HELP, table=TABLE).add_argument(
        "--schema", help=own_schema
    )
    command = add_dated(weekly_load, **headcount)
    command.add_argument("--schema", help=own_schema)
    command.add_argument(
        "--replace-redelivered",
        action="store_true",
        help="a file replaces the rows of its name",
    )
    command = add(
        backfill,
        history=INPUT_HELP,
        timekeeping=INPUT_HELP,
        calendar=INPUT_HELP,
        snapshots=TABLE,
    )
    command.add_argument(
        "--weeks", nargs="+", help="the report dates to rebuild; default: all", **date
    )
    divisions = f"the division of each cost centre: {INPUT_HELP}"
    prefix = "the start of the names of the tables to write"
    add(
        talent_metrics,
        history=INPUT_HELP,
        colleagues=INPUT_HELP,
        divisions=divisions,
        prefix=prefix,
    )
    add_dated(
        award_export,
        baskets=INPUT_HELP,
        scans=INPUT_HELP,
        identities=INPUT_HELP,
        cards=INPUT_HELP,
        destination=TABLE,
    )
    command = add(
        attrition_study,
        past=INPUT_HELP,
        colleagues=INPUT_HELP,
        current=INPUT_HELP,
        subsidiary=INPUT_HELP,
        output=FOLDER_HELP,
    )
    command.add_argument(
        "--leavers-since",
        default=PAST_ROUND_START,
        help="the first exit date that counts",
        **date,
    )
    add_dated(factor_study, colleagues=INPUT_HELP, output=FOLDER_HELP)
    add(extracts, landing=FOLDER_HELP, table=TABLE)
    add(pay_reviews, landing=FOLDER_HELP, table=TABLE)
    add(import_workbooks, folder=FOLDER_HELP, table=TABLE)
    command = add(
        import_files,
        folder=FOLDER_HELP,
        schema=f"{SCHEMA_HELP}, and header where that differs",
        table=TABLE,
    )
    command.add_argument("--format", choices=["xlsx", "csv"], default="xlsx")
    add(load_csv, folder=FOLDER_HELP, schema=SCHEMA_HELP, table=TABLE)
    add(copy_table, source=INPUT_HELP, destination=TABLE)
    command = add_dated(
        check_access, prefix="the start of the names of the sample tables"
    )
    command.add_argument(
        "tables",
        nargs="+",
        metavar="TABLE",
        help="dated tables are read for --today only",
    )
    command.add_argument(
        "--rows", type=int, default=10, help="copy this many rows of each"
    )

    command = add(
        prepare_reports,
        landing=FOLDER_HELP,
        prepared=FOLDER_HELP,
        log=TABLE,
        checkpoint=FOLDER_HELP,
    )
    command.add_argument(
        "--wait-seconds",
        type=float,
        default=WAIT_TIMEOUT_SECONDS,
        help="fail if no new report comes in this time",
    )
    add_dated(follow_reports, **headcount, checkpoint=FOLDER_HELP).add_argument(
        "--schema", help=own_schema
    )
    add(follow_departments, entries=FOLDER_HELP, table=TABLE, checkpoint=FOLDER_HELP)
    add(
        follow_awards,
        baskets=FOLDER_HELP,
        scans=FOLDER_HELP,
        identities=INPUT_HELP,
        table=TABLE,
        checkpoint=FOLDER_HELP,
    )
    add(
        follow_scores,
        arrivals=FOLDER_HELP,
        model="the model file of a study",
        table=TABLE,
        checkpoint=FOLDER_HELP,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_available_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    spark = start_session()
    if (
        args.command != "query"
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        log.warning(
            "the session's catalog is in memory: later runs will not find the tables that this one writes"
        )
    args.job(spark, args)


def _read_inputs(spark: SparkSession, *sources: str) -> list[DataFrame]:
    return [read_source(spark, source) for source in sources]


def _require_input_files(spark: SparkSession, folder: str, file_format: str) -> str:
    """The folder, if it has files to load. A mistyped name must not replace a table by an empty one."""
    if not list_files(spark, folder, f".{file_format}"):
        raise SystemExit(f"rosterlens: {folder} holds no .{file_format} file")
    return folder


def _headcount_tables(args: Namespace) -> HeadcountTables:
    return HeadcountTables(args.history, args.snapshot, args.timekeeping, args.calendar)
