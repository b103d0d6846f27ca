"""End-to-end attrition driver pipeline, producing ten tables and an overview from one cleaned extract."""

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlens.operators.reshaping import union_tables
from rosterlens.plans.factors import study
from rosterlens.plans.quality import service_dates
from rosterlens.plans.staff.records import (
    SERVICE_COLUMNS,
    clean_staff,
    with_service_columns,
)
from rosterlens.session import run_concurrently
from rosterlens.sources.folders import publish_parquet
from rosterlens.workspace import materialize, scratch


def run_factor_study(
    colleagues: DataFrame, today: dt.date, output_dir: str
) -> DataFrame:
    """Publish each table as Parquet to ``output_dir/<name>`` and return the summary from :func:`build_overview`.

    Results depend only on the extract and ``today``, so the run is idempotent: rerunning it, even after an
    interruption, leaves exactly one complete copy of each table.
    """

    def publish(name: str, build: Callable[[], DataFrame]) -> tuple[str, DataFrame]:
        return name, publish_parquet(build(), f"{output_dir}/{name}")

    with scratch(colleagues.sparkSession):
        cleaned_staff = materialize(clean_staff(colleagues))
        staff = with_service_columns(cleaned_staff, today)
        builders = {
            "optimal_bins_tree": lambda: study.fit_numeric_bins(staff),
            "optimal_bins_categorical_table": lambda: study.fit_categorical_bins(staff),
            "histogram_auto": lambda: study.compute_histograms(staff),
            "date_gap_summary": lambda: service_dates.summarize_date_gaps(
                cleaned_staff
            ),
            "attrition_drivers": lambda: study.compute_attribute_woe(staff),
            "clean_colleagues": lambda: cleaned_staff,
            "tenure_and_age": lambda: staff.select(*SERVICE_COLUMNS),
            "tenure_agreement": lambda: service_dates.summarize_tenure_agreement(staff),
            "missing_rates": lambda: service_dates.summarize_missing_dates(
                cleaned_staff
            ),
            "mismatch_summary": lambda: service_dates.summarize_service_date_mismatches(
                cleaned_staff
            ),
        }
        published = run_concurrently(
            colleagues.sparkSession,
            [partial(publish, *item) for item in builders.items()],
        )
    return build_overview(dict(published))


def build_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each attribute's missing count, bin and level counts, information values and riskiest level.

    The riskiest level has the highest attrition rate; ties are broken by level in ascending code point order.
    """
    bin_tables = {
        "numeric": tables["optimal_bins_tree"],
        "categorical": tables["optimal_bins_categorical_table"],
    }
    bin_stats = (
        union_tables(bin_tables, "kind")
        .groupBy("feature", "kind")
        .agg(
            expr("sum(if(bin_no = -1, employees, 0)) AS missing"),
            expr("int(count(*)) AS optimal_bins"),
            expr("sum(iv) AS optimal_iv"),
        )
    )
    histogram_stats = (
        tables["histogram_auto"]
        .groupBy("feature")
        .agg(expr("int(count(*)) AS histogram_bins"))
    )
    level_stats = (
        tables["attrition_drivers"]
        .groupBy("feature")
        .agg(
            expr("int(count(*)) AS levels"),
            expr("sum(employees) AS level_employees"),
            expr("sum(iv) AS level_iv"),
            expr("min(struct(-leavers / employees, level)).level AS riskiest_level"),
        )
    )
    joined = (
        bin_stats.join(histogram_stats, "feature", "left")
        .join(level_stats, "feature", "left")
        .fillna(0)
    )
    return joined.select(
        "feature",
        "kind",
        "missing",
        "histogram_bins",
        "optimal_bins",
        "optimal_iv",
        *level_stats.columns[1:],
    )
