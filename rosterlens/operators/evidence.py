"""Weight of evidence (WoE): how strongly each level of a feature separates leavers from stayers.

If ``s`` and ``l`` are a level's shares of all stayers and all leavers, then ``woe = ln(s / l)``, so
negative values indicate higher attrition. The level's information value is ``iv = (s - l) * woe``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, try_divide

from rosterlens.operators.positions import running_totals
from rosterlens.operators.reshaping import to_long
from rosterlens.workspace import materialize

# These SQL expressions require the stayer_share and leaver_share columns.
WOE = "if(stayer_share > 0 AND leaver_share > 0, ln(stayer_share / leaver_share), NULL)"
INFORMATION_VALUE = f"(stayer_share - leaver_share) * {WOE}"
JENSEN_SHANNON = """(
    if(stayer_share = 0, 0, stayer_share * ln(2 * stayer_share / (stayer_share + leaver_share)))
    + if(leaver_share = 0, 0, leaver_share * ln(2 * leaver_share / (stayer_share + leaver_share)))
) / 2"""


def level_counts(
    df: DataFrame,
    features: Mapping[str, Column] | Sequence[str],
    outcome: str,
    level_type: str = "string",
) -> DataFrame:
    """Count ``employees`` and ``leavers`` per ``feature`` and ``level``, including null levels, in one aggregation."""
    return (
        to_long(df, features, ("feature", "level"), level_type, keep=[outcome])
        .groupBy("feature", "level")
        .agg(count("*").alias("employees"), F.sum(outcome).alias("leavers"))
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``stayer_share`` and ``leaver_share`` to level counts that already include per-feature totals."""
    return counts.selectExpr(
        "*",
        "try_divide(employees - leavers, employees_total - leavers_total) AS stayer_share",
        "try_divide(leavers, leavers_total) AS leaver_share",
    )


def woe_table(
    df: DataFrame,
    features: Mapping[str, Column] | Sequence[str],
    outcome: str,
    smoothing: float = 0,
) -> DataFrame:
    """Compute counts, ``woe`` and ``iv`` for each feature and observed level.

    Rows with a null level are excluded from that feature and its totals. ``smoothing`` is added to every level's
    leaver and stayer counts. Without it, a level with no leavers or no stayers has no finite WoE and gets nulls.
    """
    counts = materialize(
        level_counts(df, features, outcome)
        .filter("level IS NOT NULL")
        .withColumns(
            {
                "stayed": expr("employees - leavers") + smoothing,
                "left": col("leavers") + smoothing,
            }
        )
    )
    totals = counts.groupBy("feature").agg(
        F.sum("stayed").alias("all_stayed"), F.sum("left").alias("all_left")
    )
    shares = {
        "stayer_share": try_divide("stayed", "all_stayed"),
        "leaver_share": try_divide("left", "all_left"),
    }
    # The totals have one row per feature, so they are safe to broadcast.
    return (
        counts.join(broadcast(totals), "feature")
        .withColumns(shares)
        .selectExpr(
            "feature",
            "level",
            "employees",
            "leavers",
            f"{WOE} AS woe",
            f"{INFORMATION_VALUE} AS iv",
        )
    )


def separation_metrics(counts: DataFrame) -> DataFrame:
    """Compute information value, Jensen-Shannon divergence, Gini and KS per feature from level counts.

    Gini and KS are computed over levels sorted by leaver rate, and the order of ties affects neither.
    All four metrics are null for a feature with no leavers or no stayers.
    """
    rates = counts.selectExpr(
        "feature", "level", "employees", "leavers", "leavers / employees AS rate"
    )
    cumulative_df = running_totals(
        rates, ["employees", "leavers"], order=["rate", "level"], by=["feature"]
    )
    return (
        with_shares(cumulative_df)
        .selectExpr(
            "*",
            "try_divide(employees_before - leavers_before, employees_total - leavers_total) AS stayers_below",
            "try_divide(leavers_before, leavers_total) AS leavers_below",
            "leavers_total > 0 AND leavers_total < employees_total AS has_both",
        )
        .groupBy("feature")
        .agg(
            expr("int(count(*)) AS levels"),
            expr(
                f"sum(coalesce({INFORMATION_VALUE}, 0)) FILTER (WHERE has_both) AS iv"
            ),
            expr(f"sum({JENSEN_SHANNON}) FILTER (WHERE has_both) AS js"),
            expr("sum(leaver_share * (2 * stayers_below + stayer_share - 1)) AS gini"),
            expr("max(abs(stayers_below - leavers_below)) AS ks"),
        )
    )
