"""Pay-round queries over the tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlens.operators import sampling
from rosterlens.operators.distributions import fixed_histogram
from rosterlens.operators.estimates import category_means
from rosterlens.operators.reshaping import union_tables, to_long
from rosterlens.plans.pay import cohort, evidence, reports
from rosterlens.plans.staff.records import deduplicate_pay_round
from rosterlens.sources.tables import read_table, read_tables

# Historical annualization factor from the pay team's check. Pass 2080 instead for the hours in a full-time year.
HOURLY_FACTOR = 280
CHARTED_ATTRIBUTES = ("grade", "area", "performance", "potential", *cohort.TALENT_FLAGS)


def attrition_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past-round employees with their model features (flags, ratios, bands), excluding involuntary exits."""
    return _load_past_cohort(spark, data_dir).select(
        "employee_id",
        "grade",
        "area",
        "performance",
        "potential",
        "annualized_rate",
        "final_adjustment",
        "hire_date",
        "termination_date",
        "terminated",
        *cohort.TALENT_FLAGS,
        "adjustment_pct",
        "market_pct",
        "adjustment_band",
        "market_band",
        "potential_level",
    )


def cohort_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile past-round and subsidiary outcome join counts for null ids, duplicates and involuntary exits."""
    colleagues_df = read_table(spark, data_dir, "colleagues")
    counts_by_table = {
        table: cohort.reconcile_outcome_join(
            read_table(spark, data_dir, table), colleagues_df
        )
        for table in ("past_adjustments", "subsidiary_roster")
    }
    return union_tables(counts_by_table, "table_name")


def outcome_population(
    spark: SparkSession, data_dir: str, since: dt.date = cohort.PAST_ROUND_START
) -> DataFrame:
    """Return the recent leavers and active staff used to evaluate risk rankings."""
    return cohort.build_outcome_population(
        read_table(spark, data_dir, "colleagues"), since
    )


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaver count and mean pay, raise and market ratio per grade."""
    return reports.summarize_by_grade(_load_past_cohort(spark, data_dir))


def adjustment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leavers and stayers by pay adjustment status, with a grade breakdown for those who received one."""
    return reports.summarize_by_adjustment(_load_past_cohort(spark, data_dir))


def talent_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition rate, talent-flag shares and mean raise by performance rating and by potential."""
    return reports.attrition_by_talent_segment(_load_past_cohort(spark, data_dir))


def talent_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of leavers for each combination of potential and performance rating."""
    return reports.build_talent_matrix(_load_past_cohort(spark, data_dir), "terminated")


def round_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee's current and past rows, including duplicates, and compute the change in pay."""
    return reports.compare_rounds(
        *read_tables(spark, data_dir, "current_adjustments", "past_adjustments")
    )


def annualize_market_reference(
    spark: SparkSession, data_dir: str, factor: float = HOURLY_FACTOR
) -> DataFrame:
    """Annualize the market reference for hourly grades and compare it with the supplied annual value."""
    return reports.check_market_annualization(
        read_table(spark, data_dir, "past_adjustments"), factor
    )


def histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms of past-round raises, past-round market ratios and current-round raises."""
    output_columns = ("series", "value")
    past_series = {
        "past_adjustment": col("adjustment_pct"),
        "past_market": col("market_pct"),
    }
    current_df = cohort.current_cohort(
        read_table(spark, data_dir, "current_adjustments")
    )
    long_df = to_long(
        _load_past_cohort(spark, data_dir), past_series, output_columns, "double"
    ).union(
        to_long(
            current_df,
            {"current_adjustment": col("adjustment_pct")},
            output_columns,
            "double",
        )
    )
    return fixed_histogram(long_df, "series")


def category_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past-round raise's mean, quartiles and 95% confidence interval per charted attribute and category."""
    df = deduplicate_pay_round(read_table(spark, data_dir, "past_adjustments"))
    return category_means(
        df.withColumn("raise_pct", col("adjustment_diff") * 100),
        CHARTED_ATTRIBUTES,
        "raise_pct",
    )


def pay_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence for attrition per raise band and per market band."""
    return evidence.compute_band_woe(_load_past_cohort(spark, data_dir))


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cohort employee's raise band and market band as weight-of-evidence values."""
    return evidence.encode_bands(_load_past_cohort(spark, data_dir))


def woe_model(
    spark: SparkSession,
    data_dir: str,
    rows_per_class: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Fit the attrition model on the two weight-of-evidence features and return its coefficients."""
    return evidence.fit_woe_model(
        _load_past_cohort(spark, data_dir), rows_per_class, seed
    )


def woe_model_balanced(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit the weight-of-evidence model after undersampling the majority class to the minority class size."""
    return evidence.fit_balanced_woe_model(_load_past_cohort(spark, data_dir), seed)


def sample_per_class(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = 42
) -> DataFrame:
    """Return a balanced random sample of the cohort with exactly ``size`` leavers and ``size`` stayers."""
    sample_df = sampling.sample_per_class(
        _load_past_cohort(spark, data_dir), "terminated", "employee_id", size, seed
    )
    return sample_df.select("terminated", "draw_no", "employee_id")


def _load_past_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.past_cohort(
        *read_tables(spark, data_dir, "past_adjustments", "colleagues")
    )
