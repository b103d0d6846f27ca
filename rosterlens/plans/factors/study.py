"""The attributes that are studied for their bearing on attrition, and their bands."""

import datetime as dt
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rosterlens.functions.bands import Bands
from rosterlens.operators.distributions import auto_histogram
from rosterlens.operators.evidence import level_counts, separation_metrics, woe_table
from rosterlens.operators.optimal_bins import categorical_bin_table, numeric_bins
from rosterlens.operators.prebinning import tree_prebins
from rosterlens.operators.reshaping import to_long
from rosterlens.plans.staff.records import clean_staff, with_service_columns
from rosterlens.sources.tables import create_local_df
from rosterlens.workspace import materialize

# Agreed edges: age and tenure in years, hourly pay, scheduled hours per week.
STAFF_BANDS = {
    "age": Bands.from_edges(0, 25, 35, 50, 58, 100),
    "tenure": Bands.from_edges(0, 0.5, 2.5, 6.5, 10.5, 65),
    "base_pay": Bands.from_edges(0, 16, 18.2, 22.4, 24.8, 26, 40),
    "weekly_hours": Bands.from_edges(0, 22, 38, 50),
}
NUMERIC_ATTRIBUTES = tuple(STAFF_BANDS)
CODED_ATTRIBUTES = ("time_type", "employee_type", "gender", "pay_group")
CATEGORICAL_ATTRIBUTES = ("promotion", "job_function", *CODED_ATTRIBUTES)
# The pay groups that are compared with each other.
COMPARED_PAY_GROUPS = ("Weekly", "Bi-weekly")


def prepare_staff(colleagues: DataFrame, today: dt.date) -> DataFrame:
    """One clean row per employee, with age, tenure, promotion and the 0/1 flag ``terminated``."""
    return with_service_columns(clean_staff(colleagues), today)


def attribute_levels(
    bands: Mapping[str, Bands] = STAFF_BANDS,
    pay_groups: Sequence[str] = COMPARED_PAY_GROUPS,
) -> dict[str, Column]:
    """Each attribute's level: the band of a numeric one, the value of the others. Null means left out."""
    levels = {name: band.label(col(name)) for name, band in bands.items()}
    levels |= {name: col(name) for name in CATEGORICAL_ATTRIBUTES}
    levels["pay_group"] = when(col("pay_group").isin(*pay_groups), col("pay_group"))
    return levels


def compute_attribute_woe(
    staff: DataFrame, bands: Mapping[str, Bands] = STAFF_BANDS, smoothing: float = 0
) -> DataFrame:
    """Weight of evidence for leaving, per attribute and level. ``smoothing`` gives rare levels a value too."""
    return woe_table(staff, attribute_levels(bands), "terminated", smoothing)


def compute_binning_quality(
    staff: DataFrame, bands: Mapping[str, Bands] = STAFF_BANDS
) -> DataFrame:
    """How well the levels of each attribute separate leavers from stayers."""
    return separation_metrics(
        level_counts(staff, attribute_levels(bands), "terminated").filter(
            "level IS NOT NULL"
        )
    )


def compute_histograms(staff: DataFrame) -> DataFrame:
    """A histogram of each numeric attribute, with the number of bins chosen from the data."""
    return auto_histogram(
        to_long(staff, NUMERIC_ATTRIBUTES, ("feature", "value"), "double"), "feature"
    )


def fit_numeric_bins(staff: DataFrame) -> DataFrame:
    """The best bins of each numeric attribute, with one turn allowed, among the cuts of a classification tree."""
    return numeric_bins(
        staff,
        NUMERIC_ATTRIBUTES,
        "terminated",
        trend="turning",
        prebinning=tree_prebins,
    )


def fit_categorical_bins(staff: DataFrame) -> DataFrame:
    """The bins of similar attrition that the levels of each categorical attribute are grouped into."""
    return categorical_bin_table(staff, CATEGORICAL_ATTRIBUTES, "terminated")


def compute_optimal_binning_quality(staff: DataFrame) -> DataFrame:
    """How well the optimal bins of each attribute, the null bin included, separate leavers from stayers."""
    staff = materialize(
        staff.select("terminated", *NUMERIC_ATTRIBUTES, *CATEGORICAL_ATTRIBUTES)
    )
    numeric = numeric_bins(staff, NUMERIC_ATTRIBUTES, "terminated")
    bins = numeric.unionByName(
        fit_categorical_bins(staff), allowMissingColumns=True
    ).withColumnRenamed("bin_no", "level")
    return separation_metrics(materialize(bins))


def build_band_dimension(
    staff: DataFrame, bands: Mapping[str, Bands] = STAFF_BANDS
) -> DataFrame:
    """Every band of every feature with its number, edges, label and staff count, 0 if it is empty."""
    declared = create_local_df(
        staff.sparkSession,
        [
            (name, band_no, *edges, label)
            for name, band in bands.items()
            for band_no, (edges, label) in enumerate(
                zip(pairwise(band.edges), band.labels)
            )
        ],
        "feature string, band_no int, lower_edge double, upper_edge double, label string",
    )
    numbers = {name: band.number(col(name)) for name, band in bands.items()}
    counts = (
        to_long(staff, numbers, ("feature", "band_no"), "int")
        .groupBy("feature", "band_no")
        .count()
    )
    return declared.join(counts, ["feature", "band_no"], "left").selectExpr(
        *declared.columns, "coalesce(count, 0) AS employees"
    )
