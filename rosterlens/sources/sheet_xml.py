"""Read and write the cell values of a single Office Open XML worksheet inside a Spark task."""

import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc

# Errors raised when parsing a corrupt, truncated or encrypted workbook that is already in memory.
_UNZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
)
WORKBOOK_READ_ERRORS = (*_UNZIP_ERRORS, ElementTree.ParseError, LookupError, ValueError)
# Cell kinds. A date is a numeric cell with a date format.
TEXT, NUMBER, DATE = range(3)
# Days from the spreadsheet epoch, 1899-12-30, to 1970-01-01.
UNIX_EPOCH_SERIAL = 25569

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"

# All parts of a single-sheet workbook except the sheet itself. Cell style 1 formats a serial number as a date.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_MEDIA_TYPE}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_DOCUMENT_RELS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_DOCUMENT_RELS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NS}"><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="2"><xf xfId="0"/><xf xfId="0" numFmtId="14" applyNumberFormat="1"/></cellXfs>'
        "</styleSheet>"
    ),
}

# Characters that are invalid in XML are escaped as _xHHHH_, as is an underscore that looks like the start of an escape.
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4})"
)
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
# IDs of the built-in date formats, and a pattern for the non-placeholder parts of a custom format.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def read_first_sheet(
    stream: BinaryIO,
) -> Iterator[tuple[int, dict[int, tuple[str, int]]]]:
    """Yield each row's number and its cells, as ``{zero-based column index: (text, kind)}``.

    Reads the first sheet in workbook order. Empty and error cells are skipped.
    """
    with zipfile.ZipFile(stream) as archive:
        sheet_part, strings_part, styles_part = _find_parts(archive)
        date_styles = (
            _parse_date_styles(archive.read(styles_part))
            if styles_part in archive.namelist()
            else set()
        )
        strings = (
            [
                _parse_rich_text(item)
                for item in _iter_children(archive, strings_part, "sst")
            ]
            if strings_part
            else []
        )
        row_no = 0
        for row in _iter_children(archive, sheet_part, "sheetData"):
            row_no = int(row.get("r", row_no + 1))
            yield row_no, _parse_row_cells(row, strings, date_styles)


def _find_parts(archive: zipfile.ZipFile) -> tuple[str, str | None, str | None]:
    """Return the archive paths of the first sheet, the shared strings and the styles."""
    parts_by_id, parts_by_type = {}, {}
    for rel in _iter_children(archive, "xl/_rels/workbook.xml.rels", "Relationships"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts_by_id[rel.attrib["Id"]] = parts_by_type[
            posixpath.basename(rel.attrib["Type"])
        ] = part
    first_sheet, *_ = _iter_children(archive, "xl/workbook.xml", "sheets")
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    return (
        parts_by_id[rel_id],
        parts_by_type.get("sharedStrings"),
        parts_by_type.get("styles"),
    )


def _parse_date_styles(xml: bytes) -> set[str]:
    """Return the indices of the cell styles whose number format includes a day, month name or year."""
    styles = ElementTree.fromstring(xml)
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/*"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("d|y|mmm", placeholders)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/*"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the children of the ``tag`` element in any namespace, parsing incrementally to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    with archive.open(part) as xml:
        while data := xml.read(1 << 14):
            parser.feed(data)
            parent = document.find(f".//{{*}}{tag}") if parent is None else parent
            if parent is not None:
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    if parent is None:
        raise ValueError(f"{part} has no {tag}")
    yield from parent


def _parse_row_cells(
    row: ElementTree.Element, strings: Sequence[str], date_styles: set[str]
) -> dict[int, tuple[str, int]]:
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    cells, column = {}, -1
    for cell in row:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(value_tag)
        column = _column_index(address.rstrip("0123456789")) if address else column + 1
        if not raw_value:
            if (inline := cell.find(inline_tag)) is not None:
                cells[column] = _parse_rich_text(inline), TEXT
        elif cell_type == "n":
            cells[column] = raw_value, (
                DATE if cell.get("s", "0") in date_styles else NUMBER
            )
        elif cell_type == "s":
            cells[column] = strings[int(raw_value)], TEXT
        elif cell_type == "b":
            cells[column] = ("TRUE" if raw_value == "1" else "FALSE"), TEXT
        elif cell_type != "e":
            cells[column] = _unescape_text(raw_value), TEXT
    return cells


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string item, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += _unescape_text(child.text or "")
        elif child.tag.endswith("}r"):
            text += _parse_rich_text(child)
    return text


def _unescape_text(text: str) -> str:
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(letters: str) -> int:
    last = ord(letters[-1]) - ord("A")
    return last if len(letters) == 1 else 26 * (_column_index(letters[:-1]) + 1) + last


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def write_sheet(
    stream: BinaryIO, header: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> int:
    """Write a single-sheet workbook batch by batch and return the row count, excluding the header."""
    rows_written = 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for part, xml in _STATIC_PARTS.items():
            archive.writestr(part, _XML_DECLARATION + xml)
        with archive.open(_SHEET_PART, "w") as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
            )
            sheet.write(
                _serialize_rows([pa.array([name]) for name in header], first_row=1)
            )
            for batch in batches:
                sheet.write(_serialize_rows(batch.columns, first_row=rows_written + 2))
                rows_written += batch.num_rows
            sheet.write(b"</sheetData></worksheet>")
    return rows_written


def _serialize_rows(columns: Sequence[pa.Array], first_row: int) -> bytes:
    row_numbers = pa.array(range(first_row, first_row + len(columns[0]))).cast(
        pa.string()
    )
    cells = [
        _concat(
            f'<c r="{_column_letters(index)}',
            row_numbers,
            '"',
            _serialize_cell_bodies(values),
            "</c>",
        ).fill_null("")
        for index, values in enumerate(columns)
    ]
    return "".join(
        _concat('<row r="', row_numbers, '">', *cells, "</row>").to_pylist()
    ).encode()


def _serialize_cell_bodies(values: pa.Array) -> pa.Array:
    """Serialize each value to the XML between the cell's address and its closing tag, preserving nulls."""
    data_type = values.type
    if pa.types.is_boolean(data_type):
        return _concat(' t="b"><v>', values.cast(pa.int8()).cast(pa.string()), "</v>")
    if pa.types.is_date32(data_type):
        return _concat(
            ' s="1"><v>',
            pc.add(values.cast(pa.int32()), UNIX_EPOCH_SERIAL).cast(pa.string()),
            "</v>",
        )
    if (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_decimal(data_type)
    ):
        numeric_cells = _concat("><v>", values.cast(pa.string()), "</v>")
        return pc.if_else(pc.is_finite(values), numeric_cells, ' t="e"><v>#NUM!</v>')
    encoded = values.cast(pa.string()).dictionary_encode()
    escaped = pa.array(
        [_escape_text(text) for text in encoded.dictionary.to_pylist()], pa.string()
    )
    return _concat(
        ' t="inlineStr"><is><t xml:space="preserve">',
        escaped.take(encoded.indices),
        "</t></is>",
    )


def _escape_text(text: str) -> str:
    return escape(
        _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text),
        {"\r": "&#13;"},
    )


def _concat(*fragments: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*fragments, "")
