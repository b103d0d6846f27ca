import csv
import datetime as dt
import io
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from rosterlens.plans.staff.files import load_extracts
from rosterlens.sources import folders
from rosterlens.sources.csv_blocks import BLOCK_BYTES, read_csv_blocks
from rosterlens.sources.csv_files import (
    infer_column_types,
    load_csv,
    read_extracts,
    read_inferred,
    write_csv,
)
from rosterlens.sources.csv_text import Lines, MalformedCsvError
from rosterlens.sources.schemas import parse_schema, read_schema
from rosterlens.sources.storage import list_files
from rosterlens.sources.tables import create_local_df
from tests.plain_readers import parse_csv_records
from tests.support import assert_same_rows

# Synthetic field fragments that cover CSV parsing edge cases.
TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\n\n",
    "\r",
    "\\",
    '\\"',
    " ",
    "\t",
    "é",
    "𝒳",
    "NA",
    "#",
    "plain",
]


def random_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))


def random_csv(rng, banner_lines):
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "﻿"]))
    buffer.writelines(
        rng.choice(["", 'one " quote', "Site,7"]) + line_end
        for _ in range(banner_lines)
    )
    for _ in range(rng.randrange(12)):
        record = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(record, quoting=quoting).writerow(
            [random_text(rng) for _ in range(rng.randint(1, 4))]
        )
        buffer.write(
            record.getvalue().removesuffix("\r\n") + line_end * rng.choice([1, 1, 1, 2])
        )
    return buffer.getvalue().removesuffix(rng.choice(["", line_end])).encode()


@pytest.mark.parametrize(
    ("block_bytes", "banner_lines"), [(1, 0), (2, 5), (7, 0), (32, 5), (1 << 20, 5)]
)
def test_reads_each_record_once_in_order_for_any_block_size(
    spark, tmp_path, block_bytes, banner_lines
):
    rng = random.Random(block_bytes)
    contents = {f"{i}.csv": random_csv(rng, banner_lines) for i in range(40)} | {
        "empty.csv": b""
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    blocks_df = read_csv_blocks(
        spark, list_files(spark, str(tmp_path)), banner_lines, block_bytes
    )
    actual = {}
    for block in blocks_df.orderBy("file_name", "block_no").collect():
        header, records = actual.setdefault(block.file_name, (block.header, []))
        assert (block.error, block.header, block.records_before) == (
            None,
            header,
            len(records),
        )
        records += block.records
    assert actual == {
        name: parse_csv_records(content, banner_lines)
        for name, content in contents.items()
    }


def parse_with_stdlib(text):
    """Return the records parsed by ``csv.reader``, or None on a parse error or an unclosed quoted field."""
    try:
        *records, last_record = filter(
            None, csv.reader(io.StringIO(text + "\nlast line", newline="\n"))
        )
    except csv.Error:
        return None
    return records if last_record == ["last line"] else None


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('"",\n\raé', max_size=14))
def test_parser_matches_stdlib_reader(text):
    if (expected := parse_with_stdlib(text)) is None:
        with pytest.raises(MalformedCsvError):
            Lines(text.encode()).records()
    else:
        assert Lines(text.encode()).records().to_pylist() == expected


@pytest.mark.parametrize("block_bytes", [1, 3, 16, BLOCK_BYTES])
def test_bare_and_unclosed_quote_handling_is_independent_of_block_size(
    spark, tmp_path, block_bytes
):
    rng = random.Random(0)
    fragments = ['"', '48" fork', '"a\nb"', ',"', '",', ",", "\n", "\n", "\r\n", "é"]
    texts = {f"{i}.csv": "".join(rng.choices(fragments, k=20)) for i in range(60)}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())

    blocks_df = read_csv_blocks(spark, list_files(spark, str(tmp_path)), 0, block_bytes)
    actual = {}
    for block in blocks_df.orderBy("file_name", "block_no").collect():
        records = actual.setdefault(block.file_name, [block.header])
        actual[block.file_name] = (
            None if block.error or records is None else records + block.records
        )
    assert actual == {name: parse_with_stdlib(text) for name, text in texts.items()}
    assert 10 < list(actual.values()).count(None) < 50


def test_large_extract_with_bare_quote_loads_all_records(spark, tmp_path, table_name):
    jobs = ['Picker 48" fork', *['"Night\nfill"', "Cashier"] * 70_000]
    content = "ID - Win,Job Functions\n" + "".join(
        f"{i},{job}\n" for i, job in enumerate(jobs, start=1)
    )
    assert (tmp_path / "large.csv").write_text(content) > BLOCK_BYTES
    loaded_df = load_extracts(spark, str(tmp_path), table_name("staff")).filter(
        "id_win = record_no"
    )
    expected_counts = [
        ('picker 48" fork', 1),
        ("night fill", 70_000),
        ("cashier", 70_000),
    ]
    assert_same_rows(loaded_df.groupBy("job_function").count(), expected_counts)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(5)
    ddl = "id bigint, a string, b string, day date, at timestamp_ntz, pay double"
    rows = [
        (
            key,
            random_text(rng),
            random_text(rng),
            dt.date(1500, 3, 1),
            dt.datetime(2024, 3, 10, 2, 30, 0, key),
            0.1 * key,
        )
        for key in range(600)
    ] + [(None,) * 6, (-1, "long " * 50_000, None, None, None, 1e-300)]
    write_csv(create_local_df(spark, rows, ddl), str(tmp_path / "out"))
    loaded_df = load_csv(spark, str(tmp_path / "out"), StructType.fromDDL(ddl))
    assert_same_rows(
        loaded_df, [[None if value == "" else value for value in row] for row in rows]
    )


@pytest.mark.parametrize("direct_moves", [32, 0])
def test_rerun_overwrites_export_and_preserves_row_order(
    spark, tmp_path, monkeypatch, direct_moves
):
    monkeypatch.setattr(folders, "DIRECT_MOVES", direct_moves)
    (tmp_path / "notes.txt").write_text("not ours")
    write_csv(spark.range(50, numPartitions=12), str(tmp_path))
    write_csv(spark.range(30).orderBy("id", ascending=False), str(tmp_path))
    parts = [
        parse_csv_records(path.read_bytes()) for path in sorted(tmp_path.glob("*.csv"))
    ]
    assert all(header == ["id"] for header, _ in parts)
    assert [int(value) for _, records in parts for (value,) in records] == list(
        reversed(range(30))
    )
    assert [
        path.read_text() for path in tmp_path.iterdir() if path.suffix != ".csv"
    ] == ["not ours"]


def test_export_stages_outside_output_dir_and_returns_row_count(spark, tmp_path):
    with folders.publishing(spark, str(tmp_path), ".csv") as staging_dir:
        spark.range(3).write.csv(staging_dir, mode="append")
        assert list(tmp_path.iterdir()) == []
    assert [
        write_csv(spark.range(num_rows).orderBy("id"), str(tmp_path))
        for num_rows in (7, 0)
    ] == [7, 0]


def test_failed_export_preserves_previous_output(spark, tmp_path):
    write_csv(spark.range(5, numPartitions=1), str(tmp_path))
    before = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    with pytest.raises(Exception, match="broken row"):
        write_csv(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('broken row'), id) AS id"
            ),
            str(tmp_path),
        )
    assert {
        path.name: path.read_bytes() for path in tmp_path.iterdir() if path.is_file()
    } == before


@pytest.mark.parametrize(
    "content",
    [
        "id,day\n1,2024-01-01,extra\n",
        "id,day\n1\n",
        "id,day\n1,soon\n",
        "id,day\n,2024-01-01\n",
        "id,other\n1,\n",
    ],
)
def test_load_fails_on_schema_mismatch(spark, tmp_path, content):
    fields = [
        {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
        {"name": "day", "type": "date"},
    ]
    (tmp_path / "schema.json").write_text(json.dumps(fields))
    schema = read_schema(spark, str(tmp_path / "schema.json"))
    (tmp_path / "good.csv").write_text("id,day\n2,\n")
    assert_same_rows(load_csv(spark, str(tmp_path), schema), [(2, None)])
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|required column id"):
        load_csv(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize(
    "fields",
    [
        [{"name": "a", "type": "RECORD"}],
        [{"name": "a", "type": "DATE", "mode": "REPEATED"}],
        [{"name": "a", "type": "DATE"}] * 2,
    ],
)
def test_parse_schema_rejects_unsupported_or_duplicate_fields(fields):
    with pytest.raises(ValueError, match="field 'a'"):
        parse_schema(json.dumps(fields))


def test_read_extracts_maps_columns_by_header_and_handles_ragged_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'ID - Win,Hire Date\n1,2020-01-05,surplus\n\n2\n"NA",05/01/2020\n'
    )
    (tmp_path / "_b [1].csv").write_text("Hire Date,Unknown,ID - Win\n2021-03-04,x,3")
    schema = StructType.fromDDL("id bigint, hire_date date, fte double")
    assert_same_rows(
        read_extracts(spark, str(tmp_path), schema, {"ID - Win": "id"}),
        [
            (1, dt.date(2020, 1, 5), None, "a.csv", 1),
            (2, None, None, "a.csv", 2),
            (None, None, None, "a.csv", 3),
            (3, dt.date(2021, 3, 4), None, "_b [1].csv", 1),
        ],
    )


def test_non_utf8_extract_raises_instead_of_dropping_records(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes("id\n1\né\n2\n".encode("latin-1"))
    with pytest.raises(PySparkException, match="latin.csv: the text is not UTF-8"):
        read_extracts(spark, str(tmp_path), StructType.fromDDL("id bigint")).collect()


def test_type_inference_uses_all_values_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Whole,Rate %,Day,Mixed,No. Set\n1,2,2020-01-01,3,NA\n"-4",5\n'
    )
    (tmp_path / "b.csv").write_text("Mixed,Rate %\n2020-01-01,0.5\n")
    (tmp_path / "c.csv").write_text("Unused\n")
    expected = {
        "Day": ("date", 1, 1),
        "Mixed": ("string", 2, 1),
        "No. Set": ("string", 0, 2),
        "Rate %": ("double", 3, 0),
        "Unused": ("string", 0, 0),
        "Whole": ("bigint", 2, 0),
    }
    assert_same_rows(
        infer_column_types(spark, str(tmp_path)),
        [(name, *profile) for name, profile in expected.items()],
    )
    typed_df = read_inferred(spark, str(tmp_path))
    assert typed_df.dtypes[:6] == [
        (name, profile[0]) for name, profile in expected.items()
    ]
    assert_same_rows(
        typed_df.select("Whole", "Rate %"), [(1, 2.0), (-4, 5.0), (None, 0.5)]
    )


def test_read_inferred_falls_back_to_string_on_bigint_overflow(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Card,Widest\n60012345678901234567,9223372036854775807\n7,1\n"
    )
    assert_same_rows(
        infer_column_types(spark, str(tmp_path)).select("inferred_type"),
        [("bigint",)] * 2,
    )
    expected = [("60012345678901234567", 2**63 - 1), ("7", 1)]
    assert_same_rows(
        read_inferred(spark, str(tmp_path)).select("Card", "Widest"), expected
    )
