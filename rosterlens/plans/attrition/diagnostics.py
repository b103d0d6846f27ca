"""Model diagnostics: predictive performance, most influential coefficients and score distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from rosterlens.functions.bands import Bands
from rosterlens.functions.text import recode
from rosterlens.operators.positions import number_rows
from rosterlens.operators.reshaping import count_all_combinations
from rosterlens.operators.scorecard import INTERCEPT
from rosterlens.plans.attrition.risk import is_predicted_leaver

# Attrition probability bands, each 20 percentage points wide.
PROBABILITY_BANDS = Bands(
    (-100, 0.2, 0.4, 0.6, 0.8, 100), ("<20", "20-40", "40-60", "60-80", ">")
)
# Chart labels for levels that are not self-explanatory.
LEVEL_CAPTIONS = {
    "<0.2": "Less than 0.2% Salary Adjustment",
    "<80": "Less than 80% Market Ratio",
}


def compute_confusion_by_split(scored_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy per ``split``, with leavers as the positive class."""
    actual = col("terminated") == 1
    predicted = is_predicted_leaver()
    return (
        scored_df.groupBy("split")
        .agg(
            count("*").alias("employees"),
            count_if(actual).alias("leavers"),
            count_if(~actual & ~predicted).alias("tn"),
            count_if(~actual & predicted).alias("fp"),
            count_if(actual & ~predicted).alias("fn"),
            count_if(actual & predicted).alias("tp"),
        )
        .withColumn("accuracy", expr("(tp + tn) / employees"))
    )


def get_top_bottom_coefficients(
    coefficients_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the levels that most increase (``side`` 'top') and decrease ('bottom') attrition, ranked by effect."""
    effect = expr("if(side = 'top', coefficient, -coefficient)")
    rank = row_number().over(
        Window.partitionBy("side").orderBy(effect.desc(), "feature", "level")
    )
    label = coalesce(recode("level", LEVEL_CAPTIONS), "level")
    return (
        coefficients_df.filter(col("feature") != INTERCEPT)
        .withColumn("side", explode(lit(["top", "bottom"])))
        .select(
            "side",
            rank.alias("place"),
            "feature",
            "level",
            label.alias("label"),
            "coefficient",
            "odds",
        )
        .filter(col("place") <= top_n)
    )


def build_score_curve(scored_df: DataFrame) -> DataFrame:
    """Return every score with its 0-based rank (``place``) by descending score."""
    # Scores have many ties; adding the ID to the sort key spreads them across partitions to avoid skew.
    order = [desc("p_terminate"), "employee_id"]
    ranked_df = number_rows(
        scored_df.select("employee_id", "p_terminate"), "place", order, start=0
    )
    return ranked_df.select("place", "p_terminate")


def count_by_probability_band(
    scored_df: DataFrame, bands: Bands = PROBABILITY_BANDS
) -> DataFrame:
    """Count employees per attrition probability band, including empty bands."""
    banded_df = scored_df.select(bands.number(col("p_terminate")).alias("band_no"))
    counts_df = count_all_combinations(
        banded_df, [], {"band_no": range(len(bands.labels))}, "employees"
    )
    return counts_df.select(
        "band_no",
        recode("band_no", dict(enumerate(bands.labels))).alias("band"),
        "employees",
    )
