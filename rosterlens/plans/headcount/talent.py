"""Weekly talent metrics: one table per business division, plus a combined rollup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from rosterlens.functions.numbers import percent
from rosterlens.functions.text import normalize_text
from rosterlens.operators.cleaning import first_per_key
from rosterlens.operators.joins import salted_join
from rosterlens.operators.reshaping import union_tables
from rosterlens.plans.headcount.history import REPORT_DATE
from rosterlens.plans.headcount.snapshot import (
    FIRST_YEAR_DAYS,
    THREE_MONTHS_DAYS,
    is_active,
)
from rosterlens.plans.staff.records import staff
from rosterlens.sources.tables import replace_table
from rosterlens.workspace import materialize

# Business divisions, in table build order.
DIVISIONS = ("distribution", "retail", "pharmacy")
# Labels for staff whose cost centre is in no division (e.g. head office) and for the overall total.
UNASSIGNED, ALL_DIVISIONS = "unassigned", "all"

_LEAVES_WITHIN_WEEK = (
    f"terminated = 'Yes' AND datediff(termination_date, {REPORT_DATE}) BETWEEN 1 AND 7"
)
_MOVED_WITHIN_YEAR = (
    f"datediff({REPORT_DATE}, position_date) BETWEEN 0 AND {FIRST_YEAR_DAYS}"
)
# The SQL predicate for each count metric, evaluated over a report's active employees.
COUNTS = {
    "heads": "true",
    "new_hires": f"datediff({REPORT_DATE}, hire_date) BETWEEN 0 AND {THREE_MONTHS_DAYS}",
    "on_leave_heads": "is_on_leave",
    "promoted": f"position_date > original_hire_date AND {_MOVED_WITHIN_YEAR}",
    "leavers": _LEAVES_WITHIN_WEEK,
    "voluntary_leavers": f"{_LEAVES_WITHIN_WEEK} AND termination_category = 'Voluntary'",
    "unmatched_heads": "id_win IS NULL",
}
RATES = {
    "new_hire_pct": "new_hires",
    "promotion_pct": "promoted",
    "turnover_pct": "leavers",
}


def build_talent_metrics(
    history: DataFrame,
    colleagues: DataFrame,
    cost_centers: DataFrame,
    prefix: str,
    divisions: Sequence[str] = DIVISIONS,
) -> DataFrame:
    """Replace each ``<prefix><division>`` table, then ``<prefix>unassigned`` and ``<prefix>all``; return the last.

    A division table has one row per report date and cost centre. It counts active employees and, among
    them, hires in the last 90 days, staff on leave, staff promoted within a year, leavers in the
    following week, and staff missing from the demographic extract. The combined table is rolled up
    from the stored division tables, so a failure leaves it and all later tables unchanged.
    """
    counts = materialize(
        _count_by_cost_center(
            history, colleagues, _map_cost_centers_to_divisions(cost_centers, divisions)
        )
    )
    division_tables = {
        name: replace_table(
            _with_rates(counts.filter(col("division") == name).drop("division")),
            f"{prefix}{name}",
        )
        for name in (*divisions, UNASSIGNED)
    }
    combined = (
        union_tables(division_tables, "division")
        .withColumn("division", explode(array("division", lit(ALL_DIVISIONS))))
        .groupBy("division", REPORT_DATE)
        .agg(*(F.sum(name).alias(name) for name in COUNTS))
    )
    return replace_table(_with_rates(combined), f"{prefix}{ALL_DIVISIONS}")


def _map_cost_centers_to_divisions(
    cost_centers: DataFrame, divisions: Sequence[str]
) -> DataFrame:
    """Map each cost centre to its first row's division if in ``divisions``, normalizing case and whitespace."""
    deduplicated = first_per_key(cost_centers, "cost_center_id")
    return deduplicated.select(
        "cost_center_id", normalize_text("division").alias("division")
    ).filter(col("division").isin(list(divisions)))


def _count_by_cost_center(
    history: DataFrame, colleagues: DataFrame, division_lookup: DataFrame
) -> DataFrame:
    """Compute the count metrics per division, report date and cost centre.

    To keep counts additive, an employee with several assignments in one week is counted only in the first,
    ordered by division and cost centre. They are unassigned only if none of those is in a division.
    """
    active = history.filter(is_active()).dropna(subset=["employee_id", REPORT_DATE])
    active = active.select(
        "employee_id", REPORT_DATE, "cost_center_id", "hire_date", "on_leave"
    )
    employee_weeks = (
        salted_join(active, division_lookup, "cost_center_id", "left")
        .withColumns(
            {
                "division": coalesce("division", lit(UNASSIGNED)),
                "is_unassigned": isnull("division"),
            }
        )
        .groupBy("employee_id", REPORT_DATE)
        .agg(
            F.min(struct("is_unassigned", "division", "cost_center_id")).alias("place"),
            F.min("hire_date").alias("hire_date"),
            expr("any(on_leave = 'Yes') AS is_on_leave"),
        )
    )
    staff_records = (
        staff(colleagues)
        .drop("hire_date")
        .withColumn("employee_id", col("id_win").cast("string"))
    )
    return (
        employee_weeks.join(staff_records, "employee_id", "left")
        .groupBy("place.division", REPORT_DATE, "place.cost_center_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in COUNTS.items()
            )
        )
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {name: percent(count_column, "heads") for name, count_column in RATES.items()}
    )
