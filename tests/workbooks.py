"""Builders for small .xlsx test files and a pure-Python reference implementation of the silver loads."""

import io
import math
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

VEHICLE_CLASSES = [
    "PURE EV",
    "ELECTRIC(BOV)",
    *[f"CLASS {number}" for number in range(3, 37)],
]
REGISTRATION_HEADER = ["S No", "Office", *VEHICLE_CLASSES, "TOTAL"]
STATION_HEADER = [f"Column {number}" for number in range(1, 16)]


def zip_parts(parts: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook_from_xml(sheet_data: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet is stored as sheet2.xml, plus a second sheet that readers must ignore."""
    second_sheet_data = '<row r="5"><c r="A5"><v>999</v></c></row>'
    targets = {
        "rId1": ("worksheet", "worksheets/sheet1.xml"),
        "rId2": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "rId3": ("sharedStrings", "sharedStrings.xml"),
    }
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    sheets = '<sheet name="Report" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
    return zip_parts(
        {
            "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
            "xl/worksheets/sheet1.xml": _worksheet_xml(second_sheet_data),
            "xl/worksheets/sheet2.xml": _worksheet_xml(sheet_data),
            "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        }
    )


def build_workbook(rows: Mapping[int, Sequence]) -> bytes:
    """Build a workbook from ``rows``, using shared strings in odd rows and inline strings in even rows."""
    shared_strings, sheet_parts = [], []
    for row_no, values in sorted(rows.items()):
        sheet_parts.append(f'<row r="{row_no}">')
        for index, value in enumerate(values):
            address = f"{_column_letters(index)}{row_no}"
            if isinstance(value, str) and row_no % 2:
                sheet_parts.append(
                    f'<c r="{address}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif isinstance(value, str):
                sheet_parts.append(
                    f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                sheet_parts.append(f'<c r="{address}"><v>{value}</v></c>')
        sheet_parts.append("</row>")
    return build_workbook_from_xml("".join(sheet_parts), "".join(shared_strings))


def make_registration_row(serial, office, pure_ev, electric_bov, total) -> list:
    return [serial, office, pure_ev, electric_bov, *[1] * 34, total]


def build_registration_workbook(
    *rows: Sequence, header: Sequence = REGISTRATION_HEADER
) -> bytes:
    return build_workbook(
        {1: ["Registrations"], 4: header, **dict(enumerate(rows, start=5))}
    )


def make_station_row(state, district, city, connectors, lat=12.5, lon=77.5) -> list:
    return [
        1,
        " Zap ",
        "Pvt",
        state,
        district,
        district,
        "7",
        city,
        "Main Rd",
        lat,
        lon,
        " AC ",
        7.4,
        7,
        connectors,
    ]


def build_station_workbook(*rows: Sequence, header: Sequence = STATION_HEADER) -> bytes:
    return build_workbook({1: header, **dict(enumerate(rows, start=2))})


def make_landing_file(path: str, content: bytes, month: int = 1) -> dict:
    return {
        "file_path": path,
        "modified_at": datetime(2026, month, 1, tzinfo=UTC),
        "file_bytes": content,
    }


def read_cells(content: bytes) -> dict[int, list] | None:
    """Return the first sheet's non-empty rows by row number, or None if the file is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))

        def read_elements(part, tag):
            return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

        rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
        target = next(
            rel.getAttribute("Target")
            for rel in relationships
            if rel.getAttribute("Id") == rel_id
        )
        has_strings = "xl/sharedStrings.xml" in archive.namelist()
        strings = (
            [
                _extract_text(si, "t")
                for si in read_elements("xl/sharedStrings.xml", "si")
            ]
            if has_strings
            else []
        )
        cells = read_elements("xl/" + target.removeprefix("/xl/"), "c")
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None
    column_indices = {_column_letters(index): index for index in range(26 * 27)}
    rows = {}
    for cell in cells:
        letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        value = _extract_text(cell, "v") or _extract_text(cell, "t")
        if value := strings[int(value)] if cell.getAttribute("t") == "s" else value:
            row = rows.setdefault(int(row_no), [])
            row += [None] * (column_indices[letters] - len(row)) + [value]
    return rows


def expected_registrations(file: Mapping) -> list[tuple] | None:
    """Return the expected silver rows for a landed registration file, or None if it is skipped."""
    rows = read_cells(file["file_bytes"])
    if rows is None or len(rows.get(4, [])) < 39:
        return None
    *_, state, name = file["file_path"].split("/")
    year_tokens = [*map(str, range(2022, 2027)), *map(str, range(21, 27))]
    year = next(
        (2000 + int(token[-2:]) for token in year_tokens if token in name), None
    )
    classes = [(header or "").upper() for header in rows[4][2:38]]
    expected = []
    for row_no, cells in rows.items():
        cells = cells + [None] * 39
        if row_no > 4 and cells[:2] != [None, None]:
            *counts, total = [
                _to_int32(_parse_number((cell or "").replace(",", "")))
                for cell in cells[2:39]
            ]
            counts = [count or 0 for count in counts]
            evs = [
                counts[classes.index(header)] if header in classes else None
                for header in VEHICLE_CLASSES[:2]
            ]
            expected.append(
                (
                    cells[0],
                    _normalize_text(cells[1]),
                    *evs,
                    sum(counts),
                    total,
                    state.lower(),
                    name,
                    year,
                )
            )
    return expected


def expected_stations(file: Mapping) -> list[tuple] | None:
    """Return the expected silver rows for a landed station file, or None if it is skipped."""
    rows = read_cells(file["file_bytes"])
    if rows is None or len(rows.get(1, [])) < 15:
        return None
    expected = []
    for row_no, cells in rows.items():
        row = dict(enumerate(cells + [None] * 15, start=1))
        if row_no > 1:
            code, *capacity_values = [
                _to_int32(_parse_number(row[column])) or 0 for column in (7, 13, 14, 15)
            ]
            coordinates = [_parse_number(row[column]) or 0.0 for column in (10, 11)]
            operator, *regions, city = [
                _normalize_text(row[column]) for column in (2, 4, 5, 6, 8)
            ]
            charger_type = row[12] and row[12].strip(" ")
            expected.append(
                (
                    operator,
                    row[3],
                    *regions,
                    code,
                    city,
                    *coordinates,
                    charger_type,
                    *capacity_values,
                )
            )
    return expected


def expected_loads(
    files: Sequence[Mapping],
) -> dict[str, dict[str, list[tuple] | None]]:
    """Return the expected silver rows by file family and matching path; skipped files map to None."""
    families = {
        "registrations": ("States/", expected_registrations),
        "stations": ("Charging_stations/", expected_stations),
    }
    return {
        family: {
            file["file_path"]: loader(file)
            for file in files
            if file["file_path"].startswith(prefix)
            and file["file_path"].endswith(".xlsx")
        }
        for family, (prefix, loader) in families.items()
    }


def expected_rows(files: Sequence[Mapping], family: str) -> list[tuple]:
    return [
        row for rows in expected_loads(files)[family].values() for row in rows or []
    ]


def _worksheet_xml(sheet_data: str) -> str:
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'


def _column_letters(index: int) -> str:
    return (chr(64 + index // 26) if index >= 26 else "") + chr(65 + index % 26)


def _extract_text(element, tag: str) -> str:
    return "".join(
        node.data
        for part in element.getElementsByTagName(tag)
        for node in part.childNodes
    )


def _normalize_text(text: str | None) -> str | None:
    return text and text.lower().strip(" ")


def _parse_number(text: str | None) -> float | None:
    text = (text or "").strip(" \t\n\v\f\r")
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def _to_int32(value: float | None) -> int | None:
    return int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None
