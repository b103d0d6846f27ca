"""A deliberately corrupted copy of the small sample tables. All edge-case values are synthetic test data."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

NON_NULL_COLUMNS = {
    "row_no",
    "rec_cre_tms",
    "src_file_nm",
    "pos_trans_id",
    "snapshot_dt",
}
UNCHANGED_TABLES = {"landing_files", "fiscal_calendar"}
# To simulate skew, a third of the rows in each of these tables get the same key.
HOT_KEYS = {
    "headcount": "employee_id",
    "timekeeping": "emple_id",
    "baskets": "identity_id",
    "scans": "pos_trans_id",
    "identities": "cons_wallt_id",
    "employee_cards": "card_num",
    "subsidiary_roster": "employee_id",
}

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "Yes ",
    "yes",
    "É\tà  Z\n",
    "a/b\\c",
    'x,"y"\r\nz',
    "<&>_x0041_\x01",
    "𝒳",
    "ﬀ",
]
_EDGE_CASE_DATES = [
    dt.date(1901, 1, 1),
    dt.date(2022, 2, 1),
    dt.date(2023, 10, 29),
    dt.date(2024, 1, 27),
    dt.date(2031, 5, 5),
]
_RECENT_DATES = [dt.date(2024, 1, day) for day in (10, 13, 14, 17, 19, 20)]
EDGE_CASES_BY_COLUMN = {
    "fte": [
        " .5 ",
        "1.",
        "-0",
        "+2e-1",
        "1e999",
        "NaN",
        "Infinity",
        "1f",
        "\t1",
        "0x10",
        "1_0",
    ],
    "seniority_date": [
        "2020-1-5",
        "2020",
        "2020-02-29",
        "2021-02-29",
        "2020-01-01 00:00",
        "2020-01-01\n",
    ],
    "work_shift": ["\tDay (Canada)\n", "(Canada)(Canada)", " Night (Canada)", ""],
    "bus_strc_path_desc": [
        "",
        "/",
        "1/",
        "a//b",
        "3",
        "x/4 y/",
        "a/٣/b",
        "a/ 1/b",
        "a/-1/b",
        "a/1\n/b",
    ],
    "report_effective_date": _RECENT_DATES,
    "appl_dt": [*_RECENT_DATES, dt.date(2024, 1, 21)],
    "trans_dt": [
        *_RECENT_DATES,
        dt.date(2024, 1, 27),
        dt.date(2024, 1, 28),
        dt.date(2031, 5, 5),
    ],
    "scan_cd": ["19277", "8727", "19277", "8727", "019277", ""],
    "adjustment_diff": [-1.0, 0.002, 0.03, 10.0, 10.01, -0.0],
    "total_adjustment": [-1.0, 0.002, 0.03, 10.0, 10.01],
    "market_ratio": [0.8, 0.95, 1.3, 10.0, 0.0],
    "base_pay": [0.0, 16.0, 22.4, 40.0, -1.0],
    "potential": {pa.int32(): [0, 5, -1], pa.string(): ["low", "High ", ""]},
    "received_adjustment": [2, -1],
}
EDGE_CASES_BY_TYPE = {
    pa.string(): _EDGE_CASE_STRINGS,
    pa.date32(): _EDGE_CASE_DATES,
    pa.float64(): [0.0, -5.0, 1e7],
    pa.int64(): [0, -7, 2**40],
}


def write_edge_case_tables(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy the tables with nulls, edge cases, duplicate rows and hot keys, in random order and small row groups."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        if name not in UNCHANGED_TABLES:
            table = pa.Table.from_pylist(
                _inject_edge_cases(name, table, rng), table.schema
            )
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)
    return str(output_dir)


def _inject_edge_cases(name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    rows = table.to_pylist()
    protected_columns = NON_NULL_COLUMNS | (
        {"identity_id"} if name == "identities" else set()
    )
    for field in table.schema:
        if field.name in protected_columns:
            continue
        edge_cases = EDGE_CASES_BY_COLUMN.get(field.name, EDGE_CASES_BY_TYPE)
        edge_cases = (
            edge_cases[field.type] if isinstance(edge_cases, dict) else edge_cases
        )
        for row in rng.sample(rows, len(rows) // 8):
            row[field.name] = rng.choice(
                [None, rng.choice(edge_cases), rng.choice(edge_cases)]
            )

    if key_column := HOT_KEYS.get(name):
        hot_key = next(
            value for value in table[key_column].to_pylist() if value is not None
        )
        for row in rng.sample(rows, len(rows) // 3):
            row[key_column] = hot_key
    if name != "identities":
        duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 5)]
        if "row_no" in table.column_names:
            max_row_no = max(row["row_no"] for row in rows)
            for offset, row in enumerate(duplicates, start=1):
                row["row_no"] = rng.choice([-offset, max_row_no + offset])
        rows += duplicates
    rng.shuffle(rows)
    return rows
