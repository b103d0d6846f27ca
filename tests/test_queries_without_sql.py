"""Check binning, model fitting, sampling and sketch queries against brute-force results or error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from rosterlens.plans.attrition import queries as attrition
from rosterlens.plans.attrition.sql import ATTRITION_RISK_SQL
from rosterlens.plans.factors import queries as factors
from rosterlens.plans.factors.sql import CATEGORY_LEVELS_SQL, NUMERIC_VALUES_SQL
from rosterlens.plans.loyalty import queries as loyalty
from rosterlens.plans.pay import queries as pay
from rosterlens.plans.pay.sql import ATTRITION_COHORT_SQL, WOE_ENCODE_SQL
from rosterlens.plans.quality import queries as quality
from tests import brute_force
from tests.support import assert_same_rows, fit_ridge_logistic, collect_rows


def query_by_feature(db, sql):
    pairs_by_feature = defaultdict(list)
    for feature, value, terminated in db.sql(sql).fetchall():
        pairs_by_feature[feature].append((value, terminated))
    return pairs_by_feature


@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (factors.optimal_bins_numeric, ("u*|d*", brute_force.quantile_cuts)),
        (factors.optimal_bins_turning, ("u*d*|d*u*", brute_force.quantile_cuts)),
        (factors.optimal_bins_tree, ("u*d*|d*u*", brute_force.tree_cuts)),
    ],
)
def test_numeric_bins_match_brute_force(spark, data_dir, db, query, rules):
    features = query_by_feature(db, NUMERIC_VALUES_SQL)
    expected = [
        (name, *row)
        for name, pairs in features.items()
        for row in brute_force.numeric_bins(pairs, *rules)
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_categorical_bins_match_brute_force(spark, data_dir, db):
    features = query_by_feature(db, CATEGORY_LEVELS_SQL)
    expected = [
        (name, *row)
        for name, pairs in features.items()
        for row in brute_force.categorical_bins(pairs)
    ]
    assert_same_rows(factors.optimal_bins_categorical(spark, data_dir), expected)


def test_categorical_bin_table_aggregates_level_counts(spark, data_dir, db):
    expected = []
    for name, pairs in query_by_feature(db, CATEGORY_LEVELS_SQL).items():
        bins = defaultdict(list)
        totals = (len(pairs), sum(label for _, label in pairs))
        for _, employees, leavers, bin_no, _ in brute_force.categorical_bins(pairs):
            bins[bin_no].append((employees, leavers))
        for bin_no, levels in bins.items():
            rates, (employees, leavers) = [
                leaver_count / size for size, leaver_count in levels
            ], map(sum, zip(*levels))
            woe_stats = brute_force.evidence((employees, leavers), totals)
            expected.append(
                (
                    name,
                    bin_no,
                    min(rates),
                    max(rates),
                    employees,
                    leavers,
                    leavers / employees,
                    *woe_stats,
                )
            )
    assert_same_rows(factors.optimal_bins_categorical_table(spark, data_dir), expected)


def test_optimal_bin_quality_metrics_match_brute_force(spark, data_dir, db):
    bins = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    for name, pairs in query_by_feature(db, NUMERIC_VALUES_SQL).items():
        for bin_no, _, _, employees, leavers, *_ in brute_force.numeric_bins(pairs):
            bins[name][bin_no] += employees - leavers, leavers
    for name, pairs in query_by_feature(db, CATEGORY_LEVELS_SQL).items():
        for _, employees, leavers, bin_no, _ in brute_force.categorical_bins(pairs):
            bins[name][bin_no] += employees - leavers, leavers
    expected = [
        (
            name,
            len(counts),
            *brute_force.compute_separation_metrics(list(counts.values())),
        )
        for name, counts in bins.items()
    ]
    assert_same_rows(factors.optimal_bins_quality(spark, data_dir), expected)


def build_expected_woe_model(db, sample_predicate="true"):
    """Fit the reference WoE model on complete rows whose per-class ``draw_no`` satisfies ``sample_predicate``."""
    train_pdf = db.sql(f"""
        WITH complete AS (
            SELECT *, row_number() OVER (PARTITION BY terminated ORDER BY md5('42:' || employee_id)) AS draw_no,
                count(*) OVER (PARTITION BY terminated) AS class_size
            FROM ({WOE_ENCODE_SQL}) WHERE woe_adjustment + woe_market IS NOT NULL)
        FROM complete WHERE {sample_predicate}""").df()
    weights = fit_ridge_logistic(
        train_pdf[["woe_adjustment", "woe_market"]].values, train_pdf.terminated.values
    ).tolist()
    return [
        (name, weight, math.exp(weight), 1 / (1 + math.exp(-weight)), len(train_pdf))
        for name, weight in zip(["intercept", "woe_adjustment", "woe_market"], weights)
    ]


def test_woe_models_match_row_level_reference_fits(spark, data_dir, db):
    assert_same_rows(pay.woe_model(spark, data_dir), build_expected_woe_model(db))
    assert_same_rows(
        pay.woe_model(spark, data_dir, rows_per_class=15),
        build_expected_woe_model(db, "draw_no <= 15"),
    )
    expected_balanced = build_expected_woe_model(
        db, "draw_no <= (SELECT min(class_size) FROM complete)"
    )
    assert_same_rows(pay.woe_model_balanced(spark, data_dir), expected_balanced)


def test_balanced_sample_draws_three_cohort_members_per_class(spark, data_dir, db):
    label_by_id = dict(
        db.sql(
            f"SELECT employee_id, terminated FROM ({ATTRITION_COHORT_SQL})"
        ).fetchall()
    )
    sampled_rows = sorted(collect_rows(pay.sample_per_class(spark, data_dir)))
    assert [row[:2] for row in sampled_rows] == [
        (label, draw_no) for label in (0, 1) for draw_no in (1, 2, 3)
    ]
    assert len({employee_id for _, _, employee_id in sampled_rows}) == 6
    assert all(
        label_by_id[employee_id] == label for label, _, employee_id in sampled_rows
    )


def test_approximate_quintiles_preserve_order_and_have_similar_sizes(
    spark, data_dir, db
):
    ranked_rows = collect_rows(attrition.approx_risk_quintiles(spark, data_dir))
    scores = db.sql(
        f"SELECT employee_id, p_terminate FROM ({ATTRITION_RISK_SQL})"
    ).fetchall()
    assert_same_rows([row[:2] for row in ranked_rows], scores)
    ranks = [
        rank for _, _, rank in sorted(ranked_rows, key=lambda row: (-row[1], row[0]))
    ]
    assert ranks == sorted(ranks) and set(ranks) == {0, 1, 2, 3, 4}
    for k in range(1, 5):
        assert abs(bisect_left(ranks, k) - k * len(ranks) / 5) <= 0.005 * len(ranks) + 2


def test_approximate_cuts_are_within_rank_error_bound(spark, data_dir, db):
    features = query_by_feature(
        db, f"FROM ({NUMERIC_VALUES_SQL}) WHERE value IS NOT NULL ORDER BY value"
    )
    cuts = sorted(collect_rows(factors.approx_prebin_cuts(spark, data_dir)))
    assert [row[:2] for row in cuts] == [
        (name, cut_no) for name in sorted(features) for cut_no in range(1, 20)
    ]
    for name, cut_no, count, cut in cuts:
        values = [value for value, _ in features[name]]
        tolerance = 0.001 * count + 1
        assert count == len(values) and cut in values
        assert (
            bisect_left(values, cut) + 1 - tolerance
            <= cut_no * count / 20
            <= bisect_right(values, cut) + tolerance
        )


def binomial_quantile(n, p, quantile):
    if p in (0, 1):
        return p
    log_binom_coeffs = [
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        for k in range(n + 1)
    ]
    pmf = np.exp(
        log_binom_coeffs
        + np.arange(n + 1) * math.log(p)
        + np.arange(n, -1, -1) * math.log(1 - p)
    )
    return bisect_left(list(accumulate(pmf)), quantile) / n


def test_bootstrap_intervals_match_binomial_quantiles_and_are_deterministic(
    spark, data_dir, db, settings
):
    intervals = collect_rows(factors.category_bootstrap_intervals(spark, data_dir))
    rates_sql = f"""
        SELECT feature, level, count(*), avg(terminated) FROM ({CATEGORY_LEVELS_SQL})
        WHERE level IS NOT NULL AND feature NOT IN ('promotion', 'job_function') GROUP BY ALL"""
    assert_same_rows([row[:4] for row in intervals], db.sql(rates_sql).fetchall())
    for _, _, n, rate, low, high in intervals:
        assert 0 <= low <= high <= 1
        assert (
            binomial_quantile(n, rate, 0.005) - 1 / n
            <= low
            <= binomial_quantile(n, rate, 0.06) + 1 / n
        )
        assert (
            binomial_quantile(n, rate, 0.94) - 1 / n
            <= high
            <= binomial_quantile(n, rate, 0.995) + 1 / n
        )
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(factors.category_bootstrap_intervals(spark, data_dir), intervals)


def test_approximate_profile_is_exact_except_for_distinct_counts(spark, data_dir, db):
    profile = collect_rows(loyalty.approx_profile_loyalty(spark, data_dir))
    columns = [
        (table, column)
        for table in ("baskets", "identities", "scans")
        for column in db.table(table).columns
    ]
    assert_same_rows([row[:2] for row in profile], columns)
    for table, column, row_count, null_count, estimate in profile:
        exact_counts = db.sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((total_count, non_null_count, distinct_count),) = exact_counts.fetchall()
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def test_frequent_codes_satisfy_support_and_error_bounds(spark, data_dir, db):
    counts = Counter(
        dict(
            db.sql(
                "SELECT scan_cd, count(*) FROM scans WHERE scan_cd IS NOT NULL GROUP BY ALL"
            ).fetchall()
        )
    )
    total = counts.total()
    actual = collect_rows(loyalty.frequent_scan_codes(spark, data_dir))
    assert {code for code, count in counts.items() if count >= 0.005 * total} <= {
        code for code, _, _ in actual
    }
    for code, estimate, total_scans in actual:
        assert (
            total_scans == total
            and counts[code] >= 0.004 * total
            and abs(estimate - counts[code]) <= 0.001 * total
        )


def test_duplicate_keys_writes_full_rows_when_prefix_is_set(
    spark, data_dir, table_name
):
    report_df = quality.duplicate_keys(spark, data_dir, rows_prefix=table_name(""))
    counts = Counter(
        (table, row[key])
        for table, key in quality.EMPLOYEE_KEYS.items()
        for row in spark.table(table_name(table)).collect()
    )
    assert_same_rows(
        report_df.select("table_name", "employee_id", "row_count"),
        [(*key, n) for key, n in counts.items()],
    )
