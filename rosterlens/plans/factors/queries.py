"""Query entry points for the attrition driver study, reading from a data directory."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor

from rosterlens.functions.bands import Bands
from rosterlens.operators import estimates
from rosterlens.operators.optimal_bins import categorical_bins, numeric_bins
from rosterlens.operators.sketches import approx_quantile_cuts
from rosterlens.plans import EXPORT_DATE
from rosterlens.plans.factors import study
from rosterlens.plans.factors.publication import run_factor_study
from rosterlens.plans.staff.records import clean_staff
from rosterlens.sources.tables import read_table
from rosterlens.workspace import Workspace


def driver_study_run(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Publish all ten tables of the attrition driver study and return an overview with one row per attribute."""
    return run_factor_study(
        read_table(spark, data_dir, "colleagues"),
        today,
        Workspace(spark, "factors").path("study"),
    )


def attrition_drivers(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = EXPORT_DATE,
    bands: Mapping[str, Bands] = study.STAFF_BANDS,
) -> DataFrame:
    """Compute the attrition weight of evidence (WoE) for each level of ten staff attributes."""
    return study.compute_attribute_woe(_load_staff(spark, data_dir, today), bands)


def binning_quality(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Compare the ten attributes by information value, Jensen-Shannon divergence, Gini and KS."""
    return study.compute_binning_quality(_load_staff(spark, data_dir, today))


def band_dimension(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = EXPORT_DATE,
    bands: Mapping[str, Bands] = study.STAFF_BANDS,
) -> DataFrame:
    """Build a dimension table of age, tenure, pay and hours bands, with each band's order, label and headcount."""
    return study.build_band_dimension(_load_staff(spark, data_dir, today), bands)


def optimal_bins_numeric(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Find the cut points for age, tenure, pay and hours that best separate leavers from non-leavers."""
    return numeric_bins(
        _load_staff(spark, data_dir, today), study.NUMERIC_ATTRIBUTES, "terminated"
    )


def optimal_bins_turning(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Find optimal cut points allowing one turning point in the trend, such as U-shaped attrition by age."""
    return numeric_bins(
        _load_staff(spark, data_dir, today),
        study.NUMERIC_ATTRIBUTES,
        "terminated",
        trend="turning",
    )


def optimal_bins_tree(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Find optimal cut points using decision tree pre-binning instead of quantiles, allowing one turning point."""
    return study.fit_numeric_bins(_load_staff(spark, data_dir, today))


def optimal_bins_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the levels of six categorical attributes into bins with similar attrition rates."""
    return categorical_bins(
        _load_staff(spark, data_dir), study.CATEGORICAL_ATTRIBUTES, "terminated"
    )


def optimal_bins_categorical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, attrition and weight of evidence for each bin of the six categorical attributes."""
    return study.fit_categorical_bins(_load_staff(spark, data_dir))


def optimal_bins_quality(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Compute the ``binning_quality`` metrics for the optimal bins, as a benchmark for the predefined bands."""
    return study.compute_optimal_binning_quality(_load_staff(spark, data_dir, today))


def approx_prebin_cuts(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Approximate the quantiles of age, tenure, pay and hours at 5% steps in one pass, as candidate cut points."""
    return approx_quantile_cuts(
        _load_staff(spark, data_dir, today), study.NUMERIC_ATTRIBUTES
    )


def histogram_auto(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Compute histograms of age, tenure, pay and hours, choosing the number of bins from the data."""
    return study.compute_histograms(_load_staff(spark, data_dir, today))


def category_bootstrap_intervals(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Estimate attrition rates with 95% bootstrap intervals by time type, employee type, gender and pay group."""
    return estimates.bootstrap_rates(
        _load_staff(spark, data_dir), study.CODED_ATTRIBUTES, "terminated", seed=seed
    )


def category_chosen_estimators(
    spark: SparkSession, data_dir: str, target: str = "base_pay"
) -> DataFrame:
    """Compute the mean, median, sum, standard deviation and trimmed mean of ``target`` (hourly pay by default).

    Statistics are reported for each level of every categorical column.
    """
    staff = clean_staff(read_table(spark, data_dir, "colleagues"))
    return estimates.estimate_by_category(
        staff, target, estimates.ESTIMATORS | {"trimmed_mean": _trimmed_mean}
    )


def _trimmed_mean(values: estimates.SortedValues) -> Column:
    """Return the mean excluding the lowest and highest 10%, which is robust to outliers such as mistyped pay rates."""
    trim_count = floor(values.size / 10)
    return values.mean_between(trim_count, values.size - trim_count)


def _load_staff(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    return study.prepare_staff(read_table(spark, data_dir, "colleagues"), today)
