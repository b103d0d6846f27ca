import pytest

from rosterlens.plans import EXPORT_DATE
from rosterlens.plans.attrition import queries, sql, study
from rosterlens.plans.factors import publication
from rosterlens.plans.factors import queries as factors
from rosterlens.sources.tables import read_table, read_tables
from tests.plain_readers import parse_csv_records, read_sheet_cells
from tests.reports import Stop, list_relative_paths, inject_crash_once
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sample_folder,
)
from tests.test_queries_match_sql import SQL_BY_QUERY

OUTPUT_SQL = {
    "attrition_risk": sql.ATTRITION_RISK_SQL,
    "score_new_cohort": sql.SCORE_NEW_COHORT_SQL,
    "attrition_model_fit": sql.MODEL_ODDS_SQL,
    "model_validation": sql.MODEL_VALIDATION_SQL,
    "ranked_past_roster": sql.RANKED_PAST_ROSTER_SQL,
    "ranked_current_roster": sql.RANKED_CURRENT_ROSTER_SQL,
    "rank_adjustment_report": sql.RANK_ADJUSTMENT_REPORT_SQL,
    "rank_outcomes": sql.RANK_OUTCOMES_SQL,
    "scenario_bands": sql.SCENARIO_BANDS_SQL,
    "scenario_costs": sql.SCENARIO_COSTS_SQL,
    "area_risk_profile": sql.UNRANKED_AREA_RISK_PROFILE_SQL,
    "subsidiary_backtest": sql.SUBSIDIARY_BACKTEST_SQL,
}
CONVERSIONS = {"VARCHAR": str, "DOUBLE": float, "INTEGER": int, "BIGINT": int}


def read_published_records(output_dir):
    """Read an output's CSV and XLSX records in file order, as dicts of column name to string value."""
    records = []
    for path in sorted(output_dir.glob("*.csv")):
        header, rows = parse_csv_records(path.read_bytes())
        records += [
            {name: cell for name, cell in zip(header, row, strict=True) if cell}
            for row in rows
        ]
    for path in sorted(output_dir.glob("*.xlsx")):
        header, *rows = read_sheet_cells(path.read_bytes()).values()
        records += [
            {header[column_letter][1]: text for column_letter, (_, text) in row.items()}
            for row in rows
        ]
    return records


@pytest.mark.parametrize("data_dir", ["sf0.01"], indirect=True)
def test_rerun_after_crash_writes_complete_outputs_without_duplicates(
    spark, data_dir, db, tmp_path, monkeypatch
):
    input_dfs = read_tables(spark, data_dir, *study.REQUIRED_COLUMNS)
    inject_crash_once(monkeypatch, study, "write_workbooks", after=False)
    with pytest.raises(Stop):
        study.run_study(*input_dfs, str(tmp_path))
    manifest = study.run_study(*input_dfs, str(tmp_path)).collect()

    assert {path.name for path in tmp_path.iterdir()} == {*OUTPUT_SQL, study.MODEL_FILE}
    for name, file_format, row_count in manifest:
        records, expected = read_published_records(tmp_path / name), db.sql(
            OUTPUT_SQL[name]
        )
        converters = {
            column: CONVERSIONS[str(dtype)]
            for column, dtype in zip(expected.columns, expected.types)
        }
        rows = [
            [
                convert(record[column]) if column in record else None
                for column, convert in converters.items()
            ]
            for record in records
        ]
        assert_same_rows(rows, expected.fetchall())
        assert row_count == len(rows) and all(
            file.endswith(file_format) for file in list_relative_paths(tmp_path / name)
        )

    scores = [
        float(record["p_terminate"])
        for record in read_published_records(tmp_path / "attrition_risk")
    ]
    ranks = [
        int(record["place"])
        for record in read_published_records(tmp_path / "area_risk_profile")
    ]
    assert scores == sorted(scores, reverse=True) and ranks == sorted(ranks)
    assert len(list_relative_paths(tmp_path / "scenario_bands")) == 4


def test_study_query_lists_all_outputs_with_row_counts(spark, data_dir, db):
    expected = [
        (
            name,
            "csv" if name in study.SCORE_FILES else "xlsx",
            len(db.sql(statement).fetchall()),
        )
        for name, statement in OUTPUT_SQL.items()
    ]
    assert_same_rows(queries.attrition_study_run(spark, data_dir), expected)


def test_study_fails_on_missing_column_before_writing_output(spark, tmp_path):
    past_df, colleagues_df, current_df, roster_df = read_tables(
        spark, sample_folder("sf0.001"), *study.REQUIRED_COLUMNS
    )
    with pytest.raises(
        ValueError, match="current_adjustments lacks the columns scenario_3"
    ):
        study.run_study(
            past_df,
            colleagues_df,
            current_df.drop("scenario_3"),
            roster_df,
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_study_runs_with_only_required_columns(spark, tmp_path):
    input_dfs = read_tables(spark, sample_folder("sf0.001"), *study.REQUIRED_COLUMNS)
    past_df, colleagues_df, current_df, roster_df = (
        df.select(*columns)
        for df, columns in zip(input_dfs, study.REQUIRED_COLUMNS.values())
    )
    manifest_df = study.run_study(
        past_df, colleagues_df, current_df, roster_df.limit(0), str(tmp_path)
    )
    assert [
        row.output_name for row in manifest_df.filter("row_count = 0").collect()
    ] == ["subsidiary_backtest"]


@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_factor_study_publishes_each_table_once_and_returns_summary(
    spark, data_dir, db, tmp_path, monkeypatch
):
    colleagues_df = read_table(spark, data_dir, "colleagues")
    inject_crash_once(monkeypatch, publication, "publish_parquet", after=False)
    with pytest.raises(Stop):
        publication.run_factor_study(
            colleagues_df.limit(50), EXPORT_DATE, str(tmp_path)
        )
    summary_df = publication.run_factor_study(colleagues_df, EXPORT_DATE, str(tmp_path))

    published_dfs = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()
    }
    sql_by_name = {
        query.__name__: statement for query, statement in SQL_BY_QUERY.items()
    }
    for name, df in published_dfs.items():
        if name in sql_by_name:
            assert_matches_sql(df, db, sql_by_name[name])
        else:
            assert_same_rows(df, collect_rows(getattr(factors, name)(spark, data_dir)))

    rows_by_table = {
        name: df.collect()
        for name, df in published_dfs.items()
        if "feature" in df.columns
    }
    expected = []
    for feature_type, name in {
        "numeric": "optimal_bins_tree",
        "categorical": "optimal_bins_categorical_table",
    }.items():
        for feature in {row.feature for row in rows_by_table[name]}:
            bins, histogram_bins, levels = (
                [row for row in rows_by_table[table] if row.feature == feature]
                for table in (name, "histogram_auto", "attrition_drivers")
            )
            missing_count = sum(row.employees for row in bins if row.bin_no == -1)
            bins_iv, levels_iv = (
                sum((row.iv or 0 for row in rows), 0.0) for rows in (bins, levels)
            )
            _, highest_risk_level = min(
                ((-row.leavers / row.employees, row.level) for row in levels),
                default=(0, None),
            )
            counts = len(levels), sum(row.employees for row in levels)
            expected.append(
                (
                    feature,
                    feature_type,
                    missing_count,
                    len(histogram_bins),
                    len(bins),
                    bins_iv,
                    *counts,
                    levels_iv,
                    highest_risk_level,
                )
            )
    assert len(published_dfs) == len(expected) == 10
    assert_same_rows(summary_df, expected)
