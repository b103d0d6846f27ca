import datetime as dt
import io
import math
import zipfile
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from rosterlens.plans.staff.files import load_inferred_workbooks, load_pay_reviews
from rosterlens.sources import storage
from rosterlens.sources.inferred_workbooks import unpivot_cells
from rosterlens.sources.sheet_xml import (
    TEXT,
    WORKBOOK_READ_ERRORS,
    read_first_sheet,
    write_sheet,
)
from rosterlens.sources.tables import create_local_df
from rosterlens.sources.workbooks import read_workbooks, write_workbooks
from rosterlens.workspace import get_shared_folder
from tests.plain_readers import read_sheet_cells
from tests.support import assert_same_rows, collect_rows

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_workbook(rows_xml, shared_strings_xml=""):
    """Build XLSX bytes with the first sheet stored as sheet2.xml, as happens after reordering sheets."""
    parts = {
        "xl/workbook.xml": f"""<workbook {MAIN_XMLNS} xmlns:r="{DOCUMENT_RELS_NS}">
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{PACKAGE_RELS_NS}">
            <Relationship Id="a" Type="{DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{DOCUMENT_RELS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="strings.xml"/>
            <Relationship Id="d" Type="{DOCUMENT_RELS_NS}/styles" Target="styles.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": f"""<styleSheet {MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy"/>
            <numFmt numFmtId="165" formatCode='[Red]0 "days"'/></numFmts>
            <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def text_cell(text, address=None):
    return f'<c {f"r={address!r}" if address else ""} t="inlineStr"><is><t>{text}</t></is></c>'


def data_rows(path):
    return [
        [text for _, text in cells.values()]
        for row_no, cells in read_sheet_cells(path.read_bytes()).items()
        if row_no > 1
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(), st.floats(allow_nan=False, allow_infinity=False)),
        min_size=1,
    )
)
@example(
    [
        ("_x0041_", 0.1),
        ("_x0041\x00", 5e-324),
        (" \r\n", 1e308),
        ("", -0.0),
        ("_xD800_", 1.0),
    ]
)
def test_sheet_round_trips_arbitrary_text_and_numbers(rows):
    buffer = io.BytesIO()
    texts, numbers = zip(*rows)
    assert write_sheet(
        buffer, ["a", "b"], [pa.record_batch({"a": texts, "b": numbers})]
    ) == len(rows)
    _, *parsed_rows = read_first_sheet(buffer)
    assert [(cells[0][0], float(cells[1][0])) for _, cells in parsed_rows] == rows


def test_columns_beyond_z_are_addressed_in_order():
    buffer = io.BytesIO()
    column_names = [f"c{i}" for i in range(54)]
    write_sheet(buffer, column_names, [])
    column_letters = list(read_sheet_cells(buffer.getvalue())[1])
    assert column_letters[25:28] + column_letters[-1:] == ["Z", "AA", "AB", "BB"]
    assert list(read_first_sheet(buffer)) == [
        (1, {index: (name, TEXT) for index, name in enumerate(column_names)})
    ]


def test_spark_types_map_to_cell_types_and_round_trip(spark, tmp_path):
    ddl = "id bigint, `Rate %` double, cost decimal(9, 2), code string, day date, flag boolean"
    rows = [
        (2**53 + 1, 0.1 + 0.2, Decimal("1.50"), "007", dt.date(2024, 1, 27), True),
        (None,) * 6,
    ]
    df = create_local_df(spark, rows, ddl)
    assert write_workbooks(df, str(tmp_path), order=[df.id.desc()]) == 2
    (path,) = tmp_path.iterdir()
    sheet = read_sheet_cells(path.read_bytes())
    assert [cell_type for cell_type, _ in sheet[2].values()] == [
        "n",
        "n",
        "n",
        "inlineStr",
        "n",
        "b",
    ]
    assert sheet[2]["E"] == ("n", "45318") and sheet[3] == {}
    assert collect_rows(read_workbooks(spark, str(tmp_path), df.schema)) == rows


def test_non_finite_numbers_become_error_cells(spark, tmp_path):
    df = create_local_df(spark, [(math.inf,), (math.nan,)], "ratio double")
    write_workbooks(df, str(tmp_path))
    assert data_rows(next(tmp_path.iterdir())) == [["#NUM!"]] * 2


def test_groups_split_across_workbooks_only_above_sheet_row_limit(spark, tmp_path):
    group_sizes = {
        "a/b": 21,
        "a_b": 10,
        "A/B": 1,
        "": 2,
        None: 11,
        "blank": 1,
        "../..": 1,
    }
    rows = [(area, key) for area, size in group_sizes.items() for key in range(size)]
    df = create_local_df(spark, rows, "area string, id int")
    assert write_workbooks(
        df, str(tmp_path), by="area", order=["id"], rows_per_sheet=11
    ) == len(rows)
    sheets = [data_rows(path) for path in sorted(tmp_path.iterdir())]
    assert all(len({tuple(row[:-1]) for row in sheet}) == 1 for sheet in sheets)
    assert (
        len(sheets) == sum(math.ceil(size / 10) for size in group_sizes.values())
        and max(map(len, sheets)) == 10
    )
    assert [
        int(row[1]) for sheet in sheets for row in sheet if row[0] == "a/b"
    ] == list(range(21))
    assert Counter(
        collect_rows(read_workbooks(spark, str(tmp_path), df.schema))
    ) == Counter(rows)


def test_rerun_overwrites_workbooks_and_archives_stale_files(spark, tmp_path):
    write_workbooks(
        create_local_df(spark, [("gone", 1), ("kept", 2)], "area string, id int"),
        str(tmp_path),
        by="area",
    )
    rerun_df = create_local_df(spark, [("kept", 3)], "area string, id int")
    write_workbooks(rerun_df, str(tmp_path), by="area")
    assert collect_rows(read_workbooks(spark, str(tmp_path), rerun_df.schema)) == [
        ("kept", 3)
    ]
    superseded_paths = Path(
        storage.resolve_filesystem(get_shared_folder(spark))[1]
    ).glob(f"rosterlens-superseded/{tmp_path.name}-*/*")
    assert len(list(tmp_path.rglob("*"))) == 1 and list(
        map(data_rows, superseded_paths)
    ) == [[["gone", "1"]]]


def test_empty_dataframe_writes_header_only_workbook(spark, tmp_path):
    empty_df = create_local_df(spark, [], "id int")
    assert write_workbooks(empty_df, str(tmp_path)) == 0
    assert [read_sheet_cells(path.read_bytes()) for path in tmp_path.iterdir()] == [
        {1: {"A": ("inlineStr", "id")}}
    ]
    assert read_workbooks(spark, str(tmp_path), empty_df.schema).isEmpty()


def test_load_pay_reviews_handles_edge_case_cells_and_quarantines_corrupt_files(
    spark, tmp_path, table_name
):
    headers = [
        "Effective Date",
        "Employee ID",
        "Management Board",
        "Received Adjustment?",
        "Current Annualized Rate",
    ]
    rows_xml = f"""
        <row>{"".join(map(text_cell, headers))}</row>
        <row><c><v>45318.75</v></c><c><v>1.0</v></c><c t="s"><v>0</v></c><c><v>0.5</v></c>{text_cell("12.5")}</row>
        <row r="7">{text_cell("45318")}{text_cell("2")}<c r="E7" t="e"><v>#DIV/0!</v></c></row>
        <row><c><v>9e9</v></c><c><f>1+2</f><v>3</v></c><c t="str"><v> NA</v></c><c s="1"/></row>
        <row>{text_cell("Total", "B9")}<c r="E9"><v>12.5</v></c></row>"""
    rich_text = (
        "<si><r><t>Supply </t></r><r><t>Network</t></r><rPh><t>hint</t></rPh></si>"
    )
    valid_workbook = make_workbook(rows_xml, rich_text)
    (tmp_path / "sound.xlsx").write_bytes(valid_workbook)
    # Synthetic files, deliberately corrupted for this test.
    corrupt_files = {
        "cut.xlsx": valid_workbook[:400],
        "empty.xlsx": b"",
        "encrypted.xlsx": valid_workbook.replace(
            b"PK\x01\x02\x14\x03\x14\x00\x00", b"PK\x01\x02\x14\x03\x14\x00\x01"
        ),
        "late fault.xlsx": make_workbook(rows_xml + "<row>", rich_text),
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)

    with pytest.raises(PySparkException, match="not a readable workbook"):
        read_workbooks(spark, str(tmp_path), spark.range(1).schema).collect()
    assert_same_rows(
        load_pay_reviews(spark, str(tmp_path), table_name("reviews")),
        [
            (
                1,
                None,
                "Supply Network",
                None,
                None,
                None,
                12.5,
                dt.date(2024, 1, 27),
                "sound.xlsx",
                2,
            ),
            (2, None, None, None, None, None, None, None, "sound.xlsx", 7),
            (3, None, " NA", None, None, None, None, None, "sound.xlsx", 8),
        ],
    )
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "Rejected").glob("*.xlsx")
    } == corrupt_files
    assert (
        "not a readable workbook"
        in (tmp_path / "Rejected" / "cut.xlsx.reason.txt").read_text()
    )


def test_bit_flips_raise_only_known_read_errors():
    valid_workbook = make_workbook(f"<row>{text_cell('a')}</row>")
    for offset in range(valid_workbook.index(b"PK\x01\x02"), len(valid_workbook)):
        for bit in range(8):
            try:
                corrupt_workbook = (
                    valid_workbook[:offset]
                    + bytes([valid_workbook[offset] ^ 1 << bit])
                    + valid_workbook[offset + 1 :]
                )
                list(read_first_sheet(io.BytesIO(corrupt_workbook)))
            except WORKBOOK_READ_ERRORS:
                continue


def test_schema_is_inferred_across_all_workbooks(spark, tmp_path, table_name):
    def number_cell(text, style=0):
        return f'<c s="{style}"><v>{text}</v></c>'

    def write_input_workbook(name, headers, *rows):
        rows_xml = "".join(
            f"<row>{''.join(cells)}</row>" for cells in [map(text_cell, headers), *rows]
        )
        (tmp_path / name).write_bytes(make_workbook(rows_xml))

    write_input_workbook(
        "a.xlsx",
        ["Id", "Rate", "Day", "No. 1", ""],
        [
            number_cell("1.0"),
            number_cell("2", 3),
            number_cell("45318.5", 1),
            number_cell("45318", 2),
        ],
        [
            text_cell("2e1"),
            text_cell(""),
            number_cell("45319", 2),
            number_cell("1E+20"),
        ],
        [
            text_cell(""),
            '<c t="e"><v>#N/A</v></c>',
            "<c/>",
            "<c/>",
            text_cell("under no header"),
        ],
    )
    write_input_workbook(
        "b.xlsx",
        ["No. 1", "Rate"],
        [text_cell("7.0"), text_cell("0.5")],
        [number_cell("7.0")],
        [number_cell("0.10")],
    )
    write_input_workbook("c.xlsx", ["id"])
    (tmp_path / "d.xlsx").write_bytes(b"")

    columns = load_inferred_workbooks(spark, str(tmp_path), table_name("sheets"))
    df = spark.table(table_name("sheets"))
    expected_types = {
        "Day": "date",
        "Id": "bigint",
        "No. 1": "string",
        "Rate": "double",
        "id (2)": "string",
    }
    assert (
        df.dtypes[2:] == list(expected_types.items())
        and (tmp_path / "Rejected/d.xlsx.reason.txt").exists()
    )
    assert_same_rows(
        df,
        [
            ("a.xlsx", 2, dt.date(2024, 1, 27), 1, "2024-01-27", 2.0, None),
            (
                "a.xlsx",
                3,
                dt.date(2024, 1, 28),
                20,
                "100000000000000000000",
                None,
                None,
            ),
            ("b.xlsx", 2, None, None, "7.0", 0.5, None),
            ("b.xlsx", 3, None, None, "7", None, None),
            ("b.xlsx", 4, None, None, "0.10", None, None),
        ],
    )
    cells = collect_rows(unpivot_cells(df, columns))
    assert (
        len(cells) == 25
        and ("b.xlsx", 2, "Rate", "double", None, 0.5, None, None) in cells
    )


def test_empty_input_directory_yields_no_cells(spark, tmp_path, table_name):
    columns = load_inferred_workbooks(spark, str(tmp_path), table_name("sheets"))
    assert unpivot_cells(spark.table(table_name("sheets")), columns).collect() == []
