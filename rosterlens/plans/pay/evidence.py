"""An attrition model that uses only pay bands, encoded by weight of evidence (WoE)."""

from pyspark.sql import DataFrame

from rosterlens.functions.text import recode
from rosterlens.operators.evidence import woe_table
from rosterlens.operators.logistic import fit_logistic, with_odds
from rosterlens.operators.sampling import sample_per_class
from rosterlens.operators.scorecard import INTERCEPT
from rosterlens.sources.tables import create_local_df
from rosterlens.workspace import materialize

# Maps each pay band column to its WoE-encoded column.
WOE_COLUMN_BY_BAND = {"adjustment_band": "woe_adjustment", "market_band": "woe_market"}
WOE_FEATURES = tuple(WOE_COLUMN_BY_BAND.values())


def compute_band_woe(cohort: DataFrame) -> DataFrame:
    """Compute the attrition WoE for each raise band and market band."""
    return woe_table(cohort, list(WOE_COLUMN_BY_BAND), "terminated")


def encode_bands(cohort: DataFrame) -> DataFrame:
    """WoE-encode each employee's two bands. The value is null if the band is missing or has only one class."""
    cohort = materialize(
        cohort.select("employee_id", "terminated", *WOE_COLUMN_BY_BAND)
    )
    # Safe to collect: at most one row per defined band.
    woe_rows = compute_band_woe(cohort).filter("woe IS NOT NULL").collect()
    woe_columns = [
        recode(band, {row.level: row.woe for row in woe_rows if row.feature == band})
        .cast("double")
        .alias(name)
        for band, name in WOE_COLUMN_BY_BAND.items()
    ]
    return cohort.select("employee_id", "terminated", *woe_columns)


def fit_woe_model(
    cohort: DataFrame, rows_per_class: int | None = None, seed: int = 42
) -> DataFrame:
    """Fit a logistic regression on employees with both WoE features and return its coefficients and odds.

    If ``rows_per_class`` is set, train on a balanced, seeded sample of that many leavers and stayers.
    """
    return _fit(encode_bands(cohort).dropna(subset=WOE_FEATURES), rows_per_class, seed)


def fit_balanced_woe_model(cohort: DataFrame, seed: int = 42) -> DataFrame:
    """Fit the WoE model on the largest balanced sample, so its odds do not depend on the base attrition rate."""
    complete_cases = encode_bands(cohort).dropna(subset=WOE_FEATURES)
    minority_count = min(
        complete_cases.selectExpr(
            "count_if(terminated = 0)", "count_if(terminated = 1)"
        ).first()
    )
    return _fit(complete_cases, minority_count, seed)


def _fit(training_df: DataFrame, rows_per_class: int | None, seed: int) -> DataFrame:
    if rows_per_class is not None:
        training_df = sample_per_class(
            training_df, "terminated", "employee_id", rows_per_class, seed
        )
    model = fit_logistic(training_df, "terminated", WOE_FEATURES)
    terms = [
        *zip(WOE_FEATURES, model.coefficients.tolist()),
        (INTERCEPT, model.intercept),
    ]
    coefficients = with_odds(
        create_local_df(
            training_df.sparkSession, terms, "feature string, coefficient double"
        )
    )
    return coefficients.selectExpr("*", f"{model.training_rows}L AS training_rows")
