"""Read XLSX workbooks (ECMA-376) into one row per cell. Formula cells return their cached result.

Sheets are streamed row by row. Only the shared strings table is fully loaded, since any cell may reference any entry.
"""

import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import reduce
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from ampatlas.sources.archives import ZIP_ERRORS, open_archive
from ampatlas.sources.files import Content, Undecodable, contents, decode_files

_CELL_REFERENCE = re.compile(r"([A-Z]+)(\d+)")
# Characters that are invalid in XML are escaped as _xHHHH_.
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _read_relationships(
    workbook: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of `part` to its type and target archive member."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        workbook.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", folder, relationship.attrib["Target"])
            )[1:],
        )
        for relationship in relationships
    }


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, local_name: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements named `local_name` from a part. Each is cleared when the iterator advances."""
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == local_name:
                yield element
                element.clear()


def _unescape(text: str) -> str:
    unescaped, count = _ESCAPE.subn(lambda match: chr(int(match[1], 16)), text)
    return (
        unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        if count
        else text
    )


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    ns = _namespace(item)
    return _unescape(
        "".join(
            element.findtext(f"{ns}t", "")
            for element in (item, *item.findall(f"{ns}r"))
        )
    )


def _parse_cell_value(
    cell: ElementTree.Element, ns: str, shared_strings: Sequence[str]
) -> str | float | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{ns}v")
    if cell_type == "inlineStr":
        item = cell.find(f"{ns}is")
        return None if item is None else _extract_rich_text(item)
    if raw_value is None or not raw_value and cell_type != "str":
        return None
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE"
    return _unescape(raw_value)


def _iter_sheet_cells(
    rows: Iterator[ElementTree.Element], shared_strings: Sequence[str]
) -> Iterator[tuple]:
    """Yield (row, column, text, number) per cell. A row or cell without a reference takes the next position."""
    row_no = 0
    for row in rows:
        ns = _namespace(row)
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        for cell in row.findall(f"{ns}c"):
            col_no += 1
            if cell_ref := _CELL_REFERENCE.fullmatch(cell.get("r", "")):
                row_no = int(cell_ref[2])
                col_no = reduce(
                    lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1,
                    cell_ref[1],
                    0,
                )
            if max(row_no, col_no) >= 2**31:
                raise ValueError("a cell lies outside any sheet")
            value = _parse_cell_value(cell, ns, shared_strings)
            if value is not None:
                yield (
                    (row_no, col_no, value, None)
                    if isinstance(value, str)
                    else (row_no, col_no, None, value)
                )


def _iter_workbook_cells(workbook: zipfile.ZipFile) -> Iterator[tuple]:
    workbook_part = dict(_read_relationships(workbook, "").values())["officeDocument"]
    relationships = _read_relationships(workbook, workbook_part)
    strings_part = dict(relationships.values()).get(
        "sharedStrings", "xl/sharedStrings.xml"
    )
    items = (
        _iter_elements(workbook, strings_part, "si")
        if strings_part in workbook.namelist()
        else ()
    )
    shared_strings = [_extract_rich_text(item) for item in items]
    for sheet in ElementTree.fromstring(workbook.read(workbook_part)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        (rel_id,) = (
            value for key, value in sheet.attrib.items() if key.endswith("}id")
        )
        for cell in _iter_sheet_cells(
            _iter_elements(workbook, relationships[rel_id][1], "row"), shared_strings
        ):
            yield sheet.attrib["name"], *cell


def _decode_workbook(content: Content) -> Iterator[tuple]:
    try:
        with open_archive(content) as workbook:
            yield from _iter_workbook_cells(workbook)
    except (*ZIP_ERRORS, LookupError, ElementTree.ParseError) as error:
        raise Undecodable("unreadable") from error


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one row per populated cell, with numbers in `number_value` and all other values in `text_value`."""
    cell_schema = (
        "sheet string, row_no int, col_no int, text_value string, number_value double"
    )
    return decode_files(contents(files_df), _decode_workbook, cell_schema)
