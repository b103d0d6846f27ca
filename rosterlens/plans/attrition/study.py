"""End-to-end attrition study pipeline, producing one model, two score files and ten workbook reports."""

import datetime as dt
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rosterlens.plans.attrition import diagnostics, ranks, scenarios
from rosterlens.plans.attrition.risk import RANKINGS, rank_rounds
from rosterlens.plans.pay.cohort import (
    PAST_ROUND_START,
    TALENT_FLAGS,
    current_cohort,
    past_cohort,
)
from rosterlens.session import run_concurrently
from rosterlens.sources.csv_files import write_csv
from rosterlens.sources.schemas import require_columns
from rosterlens.sources.tables import create_local_df
from rosterlens.sources.workbooks import write_workbooks
from rosterlens.workspace import materialize_with_count

MODEL_FILE = "attrition_model.json"

_PAY_ROUND_COLUMNS = (
    "row_no",
    "employee_id",
    "area",
    "performance",
    "potential",
    "annualized_rate",
)
_PAST_PAY_COLUMNS = (
    "received_adjustment",
    "adjustment_diff",
    "final_adjustment",
    "final_salary",
    "market_annualized",
)
REQUIRED_COLUMNS = {
    "past_adjustments": (*_PAY_ROUND_COLUMNS, *_PAST_PAY_COLUMNS, *TALENT_FLAGS),
    "colleagues": (
        "row_no",
        "id_win",
        "hire_date",
        "terminated",
        "termination_date",
        "termination_category",
    ),
    "current_adjustments": (
        *_PAY_ROUND_COLUMNS,
        "market_ratio",
        "total_adjustment",
        *scenarios.SCENARIOS,
    ),
    "subsidiary_roster": ("row_no", "employee_id"),
}

SCORE_FILES = ("attrition_risk", "score_new_cohort")
# Split rosters into smaller workbooks that open quickly and can be written in parallel.
ROSTER_ROWS = 100_000
# Write options for each report: sort order, and optionally a row limit or a column to partition workbooks by.
WORKBOOK_LAYOUTS = {
    "attrition_model_fit": {"order": ["feature", "level"]},
    "model_validation": {"order": ["split"]},
    "ranked_past_roster": {
        "order": ["risk_rank", "employee_id"],
        "rows_per_sheet": ROSTER_ROWS,
    },
    "ranked_current_roster": {"order": ["row_no"], "rows_per_sheet": ROSTER_ROWS},
    "rank_adjustment_report": {
        "order": ["risk_rank", "terminated", "received_adjustment"]
    },
    "rank_outcomes": {"order": ["cohort", "risk_rank", "terminated"]},
    "scenario_bands": {"order": ["area", "risk_rank", "band"], "by": "scenario"},
    "scenario_costs": {"order": ["area", "risk_rank"]},
    "area_risk_profile": {"order": ["place"]},
    "subsidiary_backtest": {"order": ["row_no"], "rows_per_sheet": ROSTER_ROWS},
}


class PublishedOutput(NamedTuple):
    """A published DataFrame with its file format and the number of rows written."""

    rows: DataFrame
    file_format: str
    row_count: int


def publish(name: str, rows: DataFrame, output_dir: str) -> PublishedOutput:
    """Write a study output to its subdirectory of ``output_dir``, overwriting any previous version.

    Score files are written as CSV in descending risk order; reports are written as workbooks.
    """
    output_path = f"{output_dir}/{name}"
    if name in SCORE_FILES:
        return PublishedOutput(
            rows,
            "csv",
            write_csv(rows.orderBy(desc("p_terminate"), "employee_id"), output_path),
        )
    rows, row_count = materialize_with_count(rows)
    return PublishedOutput(
        rows,
        "xlsx",
        write_workbooks(rows, output_path, **WORKBOOK_LAYOUTS[name], total=row_count),
    )


def run_study(
    past_adjustments: DataFrame,
    colleagues: DataFrame,
    current_adjustments: DataFrame,
    subsidiary_roster: DataFrame,
    output_dir: str,
    leavers_since: dt.date = PAST_ROUND_START,
) -> DataFrame:
    """Train once, publish the model and all twelve outputs, and return an output manifest with row counts.

    Required columns are validated before anything is written. The run is deterministic and idempotent:
    rerunning it, even after an interruption, leaves exactly one complete copy of each output.
    """
    spark = past_adjustments.sparkSession
    inputs = (past_adjustments, colleagues, current_adjustments, subsidiary_roster)
    for df, (table_name, columns) in zip(inputs, REQUIRED_COLUMNS.items()):
        require_columns(df, columns, table_name)

    model, past, current = rank_rounds(
        past_cohort(past_adjustments, colleagues),
        current_cohort(current_adjustments),
        list(RANKINGS),
    )
    model.save(spark, f"{output_dir}/{MODEL_FILE}")
    builders = {
        "area_risk_profile": lambda: scenarios.build_area_risk_profile(past, current),
        "scenario_bands": lambda: scenarios.count_by_raise_band(past, current),
        "scenario_costs": lambda: scenarios.summarize_costs(past, current),
        "ranked_current_roster": lambda: ranks.build_current_roster(
            current_adjustments, current
        ),
        "ranked_past_roster": lambda: ranks.build_past_roster(past),
        "rank_outcomes": lambda: ranks.count_outcomes_by_rank(
            past, current, colleagues, leavers_since
        ),
        "rank_adjustment_report": lambda: ranks.summarize_raises_by_rank(past),
        "subsidiary_backtest": lambda: ranks.backtest(
            subsidiary_roster, current, colleagues
        ),
        "attrition_risk": lambda: ranks.select_past_scores(past),
        "score_new_cohort": lambda: ranks.select_current_scores(current),
        "model_validation": lambda: diagnostics.compute_confusion_by_split(past),
        "attrition_model_fit": lambda: model.table(spark),
    }

    def build_and_publish(
        name: str, build: Callable[[], DataFrame]
    ) -> tuple[str, str, int]:
        published = publish(name, build(), output_dir)
        return name, published.file_format, published.row_count

    manifest = run_concurrently(
        spark,
        [partial(build_and_publish, name, build) for name, build in builders.items()],
    )
    return create_local_df(
        spark, manifest, "output_name string, file_format string, row_count bigint"
    )
