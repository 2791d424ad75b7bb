"""Builders for small test inputs. All names, addresses and figures are synthetic."""

import io
import struct
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ampatlas.operators.cleaning import parse_coordinates
from ampatlas.operators.crs import GDA2020, with_epsg
from ampatlas.schemas import (
    CORRESPONDENCE_COLUMNS,
    GEOMETRY_TYPE,
    REGION_ATTRIBUTES,
    REGION_LABELS,
    REGISTER_COLUMNS,
    REGISTER_SCHEMA,
)

_ATTRIBUTES_SCHEMA = (
    ", ".join(f"{name} string" for name in REGION_LABELS) + ", areasqkm26 double"
)
GDA2020_PRJ = (
    b'GEOGCS["GDA2020",DATUM["GDA2020",SPHEROID["GRS_1980",6378137.0,298.257222101]]]'
)


def timestamp_for_day(day_offset: float) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_df(spark, rows: Sequence[Sequence | Mapping], ddl: str):
    """Create a small DataFrame via Arrow so that scanning it starts no Python tasks."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df, *columns, order="record_id"):
    """Collect rows sorted by `order` as tuples, or as scalars if only one column is selected."""
    rows = df.orderBy(order).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_by_key(df, key):
    return {row[key]: row for row in df.collect()}


def register(spark, rows: Sequence[Mapping] = (), **columns):
    """Build a raw register DataFrame from row dictionaries or one list per column.

    Omitted columns are null unless they have a default.
    """
    rows = list(rows) or [
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    ]
    records = [
        {
            "record_id": record_id,
            "dataset_id": "d1",
            "retrieved_at": timestamp_for_day(0),
            **row,
        }
        for record_id, row in enumerate(rows, 1)
    ]
    return make_df(
        spark,
        [[row.get(name) for name in REGISTER_COLUMNS] for row in records],
        REGISTER_SCHEMA,
    )


def at(x: float, y: float, **fields) -> dict:
    return {"longitude": repr(float(x)), "latitude": repr(float(y)), **fields}


def positions(spark, points):
    return parse_coordinates(register(spark, [at(x, y) for x, y in points]))


def make_aliases_df(spark, aliases: Mapping[str, str] | None = None):
    return make_df(
        spark,
        list((aliases or {}).items()),
        "operator_alias string, standard_name string",
    )


def box(west, south, east, north):
    """Return the bounding box as a closed, counter-clockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_region_attributes(code: str, **overrides) -> dict:
    parent = ("1G", "Greater Corrowen") if code < "105" else ("1R", "Rest of Veldoria")
    defaults = (code, f"Region {code}", *parent, code[0], f"State {code[0]}", 100.0)
    return dict(zip(REGION_ATTRIBUTES, defaults, strict=True)) | overrides


def regions(spark, shapes: Mapping[str, list | None], epsg=GDA2020, **overrides):
    """Build a DataFrame of boundary features from shapes keyed by region code. The first digit is the state code."""

    def to_float_coordinates(shape):
        return shape and [
            [[(float(x), float(y)) for x, y in ring] for ring in rings]
            for rings in shape
        ]

    rows = [
        (
            *make_region_attributes(code, **overrides).values(),
            to_float_coordinates(shape),
        )
        for code, shape in shapes.items()
    ]
    df = make_df(spark, rows, f"{_ATTRIBUTES_SCHEMA}, geometry {GEOMETRY_TYPE}")
    return with_epsg(df, "geometry", epsg) if epsg else df


def wkb(shape, order="<", multi=True) -> bytes:
    def pack_header(geometry_type, count):
        return struct.pack(f"{order}BII", order == "<", geometry_type, count)

    def pack_ring(ring):
        return struct.pack(
            f"{order}I{2 * len(ring)}d",
            len(ring),
            *(value for point in ring for value in point),
        )

    polygons = [
        pack_header(3, len(rings)) + b"".join(map(pack_ring, rings)) for rings in shape
    ]
    return pack_header(6, len(polygons)) + b"".join(polygons) if multi else polygons[0]


def make_draft_features_df(spark, features: Sequence[Mapping]):
    """Build a DataFrame of draft features from dictionaries containing at least `geometry_wkb`."""
    rows = [
        {
            "feature_id": feature_id,
            "release_id": 1,
            "epsg": GDA2020,
            **make_region_attributes(str(100 + feature_id)),
            **feature,
        }
        for feature_id, feature in enumerate(features, 1)
    ]
    return make_df(
        spark,
        rows,
        f"feature_id long, release_id long, epsg int, {_ATTRIBUTES_SCHEMA}, geometry_wkb binary",
    )


def link(old_code, new_code, ratio="1", quality="Good", flag="0") -> tuple:
    return (
        old_code,
        new_code,
        new_code and f"Region {new_code}",
        ratio,
        quality,
        "Good",
        flag,
    )


def correspondence(spark, rows):
    return make_df(
        spark, rows, ", ".join(f"{name} string" for name in CORRESPONDENCE_COLUMNS)
    )


def make_population_df(spark, populations: Sequence[tuple]):
    rows = [
        (code[0], code, None if count is None else float(count))
        for code, count in populations
    ]
    return make_df(
        spark,
        rows,
        "state_code string, sa4_code_2021 string, resident_population double",
    )


def make_population_sheets(
    populations: Mapping[int, object], total, gap: int = 0
) -> dict[str, dict]:
    """Build population sheets as {(row, column): value}, with a subtotal row and a growth column.

    `gap` shifts the columns to the right.
    """
    code_col, name_col, prior_year_col, year_col, growth_col = (
        column + gap for column in (3, 4, 5, 6, 8)
    )
    region_sheet = {
        (1, 1): "Residents",
        (5, prior_year_col): 2024,
        (5, year_col): 2025,
        (5, growth_col): 2025,
    }
    region_sheet |= {(6, code_col): "SA4 code", (6, name_col): "SA4 name"}
    for row, (region, count) in enumerate(populations.items(), 7):
        row_values = {
            1: region // 100,
            code_col: region,
            name_col: f"Old {region}",
            prior_year_col: 1,
            year_col: count,
            growth_col: 0.5,
        }
        region_sheet |= {
            (row, column): value
            for column, value in row_values.items()
            if value is not None
        }
    region_sheet |= {
        (7 + len(populations), 1): 1,
        (7 + len(populations), code_col): "Total",
        (7 + len(populations), year_col): 99,
    }
    state_sheet = {(5, 3 + gap): 2025, (7, 1): 2, (7, 3 + gap): 5, (8, 1): 1}
    return {
        "Table 3": region_sheet,
        "Table 5": state_sheet | ({} if total is None else {(8, 3 + gap): total}),
    }


def cells(spark, sheets: Mapping[str, Mapping]):
    rows = [
        (
            sheet,
            row,
            column,
            *((value, None) if isinstance(value, str) else (None, float(value))),
        )
        for sheet, content in sheets.items()
        for (row, column), value in content.items()
    ]
    return make_df(
        spark,
        rows,
        "sheet string, row_no int, col_no int, text_value string, number_value double",
    )


def make_landed_files_df(spark, files: Sequence[bytes | Mapping]):
    """Build a DataFrame of landed files from raw bytes or dictionaries containing at least `file_bytes`."""
    rows = [
        {
            "file_id": file_id,
            "file_path": f"bronze/{file_id}/file",
            "kind": "register",
            "source_url": f"https://portal.example/{file_id}",
            "http_content_type": None,
            "retrieved_at": timestamp_for_day(0),
            **({"file_bytes": file} if isinstance(file, bytes) else file),
        }
        for file_id, file in enumerate(files, 1)
    ]
    string_fields = (
        "file_path string, kind string, source_url string, http_content_type string"
    )
    return make_df(
        spark,
        rows,
        f"file_id long, {string_fields}, retrieved_at timestamp, file_bytes binary",
    )


def make_sidecars_df(spark, rows: Sequence[tuple] = ()):
    return make_df(
        spark, list(rows), "file_path string, written_at timestamp, body string"
    )


def make_zip_archive(
    members: Mapping[str, bytes | str], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_shapefile(
    features: Sequence[tuple[Mapping, list | None]], stem="regions", prj=GDA2020_PRJ
) -> dict[str, bytes]:
    """Build a shapefile's component files from (attributes, rings) pairs. Clockwise rings are exterior rings."""
    records = b""
    for record_number, (_, rings) in enumerate(features, 1):
        body = struct.pack("<i", 0)
        if rings is not None:
            offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            coords = [value for ring in rings for point in ring for value in point]
            body = struct.pack(
                f"<i32xii{len(offsets)}i{len(coords)}d",
                5,
                len(rings),
                len(coords) // 2,
                *offsets,
                *coords,
            )
        records += struct.pack(">ii", record_number, len(body) // 2) + body
    header = struct.pack(">i20xi", 9994, 50 + len(records) // 2) + struct.pack(
        "<ii64x", 1000, 5
    )

    names = list(features[0][0] if features else REGION_ATTRIBUTES)
    width = 30
    dbf = struct.pack(
        "<B3xIHH20x", 3, len(features), 33 + 32 * len(names), 1 + width * len(names)
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xB15x", name.upper().encode(), b"C", width)
            for name in names
        )
        + b"\r"
    )
    for fields, _ in features:
        dbf += b" " + b"".join(
            ("" if value is None else str(value)).encode().ljust(width)
            for value in fields.values()
        )
    return {
        f"{stem}.shp": header + records,
        f"{stem}.shx": header,
        f"{stem}.dbf": dbf + b"\x1a",
        f"{stem}.prj": prj,
    }


def _sheet_xml(content: Mapping | str) -> str:
    if isinstance(content, str):
        return content

    def render_cell(row, column, value):
        cell_ref = (
            (chr(64 + (column - 1) // 26) if column > 26 else "")
            + chr(65 + (column - 1) % 26)
            + str(row)
        )
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return f'<c r="{cell_ref}"><v>{value}</v></c>'

    xml_by_row = {
        row: "".join(
            render_cell(*pos, content[pos]) for pos in sorted(content) if pos[0] == row
        )
        for row, _ in content
    }
    return "".join(
        f'<row r="{row}">{xml_by_row[row]}</row>' for row in sorted(xml_by_row)
    )


def workbook(sheets: Mapping[str, Mapping | str], shared: str = "") -> bytes:
    """Build an XLSX file. Each sheet is a {(row, column): value} mapping or the raw XML of its rows."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    package_xmlns = (
        'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    )
    relationships_uri = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def render_relationships(targets):
        elements = "".join(
            f'<Relationship Id="r{i}" Type="{relationships_uri}/{k}" Target="{t}"/>'
            for i, (k, t) in enumerate(targets)
        )
        return f"<Relationships {package_xmlns}>{elements}</Relationships>"

    parts = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    sheet_elements = "".join(
        f'<sheet name="{escape(name)}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    members = {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_uri}"><sheets>{sheet_elements}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            [*(("worksheet", p) for p in parts), ("sharedStrings", "/xl/s.xml")]
        ),
        "xl/s.xml": f"<sst {main_xmlns}>{shared}</sst>",
    }
    for part, content in zip(parts, sheets.values(), strict=True):
        members[f"xl/{part}"] = (
            f"<worksheet {main_xmlns}><sheetData>{_sheet_xml(content)}</sheetData></worksheet>"
        )
    return make_zip_archive(members)
