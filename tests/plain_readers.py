"""Plain Python whole-file readers, used as reference implementations for the distributed readers."""

import csv
import datetime as dt
import io
import re
import zipfile
from decimal import Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

NULL_MARKERS = {"", "NA", "N/A", "NULL"}
SENSITIVE_COLUMNS = {
    "Worker",
    "Top Talent?",
    "Hot Skill?",
    "Performance Rating",
    "Potential Rating",
    "Retention Risk",
}
REPORT_COLUMNS = (
    "employee_id report_effective_date cch_level_03 active_status store_support_colleague hire_date work_shift gender "
    "cost_center_id time_type on_leave pay_rate_type job_category employee_type job_profile location"
).split()


def read_landing_files(
    data_dir: str, folder: str, suffix: str = ""
) -> dict[str, bytes]:
    files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    matches = (
        (re.fullmatch(f"{folder}/([^/]+)", file["file_path"]), file["content"])
        for file in files
    )
    return dict(
        sorted(
            (match[1], content)
            for match, content in matches
            if match and match[1].endswith(suffix)
        )
    )


def parse_csv_records(
    content: bytes, skip: int = 0
) -> tuple[list[str], list[list[str]]]:
    text = "\n".join(content.decode("utf-8-sig").split("\n")[skip:])
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return header, records


def normalize_header(header: str) -> str:
    return (
        re.sub("_+", "_", header.replace("-", "_").replace(" ", "_"))
        .replace("?", "")
        .lower()
    )


def parse_date(text: str | None) -> dt.date | None:
    try:
        return (
            dt.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def parse_float(text: str | None) -> float | None:
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "")
        else None
    )


def parse_int(text: str | None) -> int | None:
    return (
        int(Decimal(text))
        if parse_float(text) is not None and Decimal(text) % 1 == 0
        else None
    )


def read_report(content: bytes) -> tuple[str, list[tuple]]:
    """Return a report's validation status and typed records (empty unless the status is 'ok')."""
    header, records = parse_csv_records(content, skip=5)
    columns = [
        cell if cell in SENSITIVE_COLUMNS else normalize_header(cell) for cell in header
    ]
    if not SENSITIVE_COLUMNS <= set(columns) or sorted(
        column for column in columns if column not in SENSITIVE_COLUMNS
    ) != sorted(REPORT_COLUMNS):
        return "bad_header", []
    if any(len(record) != len(header) for record in records):
        return "bad_record", []
    rows = [
        {
            column: None if cell in NULL_MARKERS else cell
            for column, cell in zip(columns, record)
        }
        for record in records
    ]
    for row in rows:
        for column in ("report_effective_date", "hire_date"):
            if row[column] and not parse_date(row[column]):
                return "bad_date", []
            row[column] = parse_date(row[column])
    return "ok", [tuple(row[column] for column in REPORT_COLUMNS) for row in rows]


def read_accepted_records(data_dir: str) -> list[tuple]:
    """Return the records from all valid reports, each with its source file name appended."""
    reports = read_landing_files(data_dir, "headcount", ".csv")
    return [
        (*row, file_name)
        for file_name, content in reports.items()
        for row in read_report(content)[1]
    ]


def read_sheet_cells(content: bytes) -> dict[int, dict[str, tuple[str, str]]]:
    """Parse the first XLSX worksheet into ``{row number: {column letters: (cell type, text)}}``."""

    def extract_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    rel_id = (
        parts["xl/workbook.xml"].getElementsByTagName("sheet")[0].getAttribute("r:id")
    )
    relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
        "Relationship"
    )
    (sheet_path,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == rel_id
    )
    shared_strings = (
        parts["xl/sharedStrings.xml"].getElementsByTagName("si")
        if "xl/sharedStrings.xml" in parts
        else []
    )
    rows = {}
    for row in parts[f"xl/{sheet_path}"].getElementsByTagName("row"):
        cells = rows[int(row.getAttribute("r"))] = {}
        for cell in row.getElementsByTagName("c"):
            cell_type = cell.getAttribute("t") or "n"
            text = extract_text(cell, "v") or extract_text(cell, "t")
            column_letters = cell.getAttribute("r").rstrip("0123456789")
            cells[column_letters] = cell_type, (
                extract_text(shared_strings[int(text)], "t")
                if cell_type == "s"
                else text
            )
    return rows
