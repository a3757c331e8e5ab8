"""Helpers for building small XLSX files and parsing them independently of the production reader."""

from __future__ import annotations

import io
import re
import zipfile
from html import escape, unescape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def make_xlsx_package(sheet_data: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook from raw XML. The first tab is ``sheet2.xml``; ``sheet1.xml`` is a decoy."""
    decoy_row = '<row r="2"><c r="A2" t="inlineStr"><is><t>decoy</t></is></c></row>'
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="data" sheetId="2" r:id="rId2"/>'
            '<sheet name="notes" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">'
            f'<Relationship Id="rId1" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet2.xml"/>'
            f'<Relationship Id="rId3" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
            "</Relationships>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        **{
            f"xl/worksheets/sheet{sheet_no}.xml": (
                f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            )
            for sheet_no, rows_xml in ((1, decoy_row), (2, sheet_data))
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(rows: list[tuple]) -> bytes:
    """Build a workbook with a header and the given rows.

    Odd-numbered rows use shared strings and even-numbered rows use inline strings.
    """
    shared_strings, sheet_fragments = [], []
    for row_no, row in enumerate([("any", "header"), *rows], start=1):
        sheet_fragments.append(f'<row r="{row_no}">')
        for column, value in zip("ABCDEF", row):
            cell_prefix = f'<c r="{column}{row_no}"'
            text_xml = f'<t xml:space="preserve">{escape(str(value))}</t>'
            if isinstance(value, int | float):
                sheet_fragments.append(f"{cell_prefix}><v>{value}</v></c>")
            elif value is not None and row_no % 2:
                sheet_fragments.append(
                    f'{cell_prefix} t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si>{text_xml}</si>")
            elif value is not None:
                sheet_fragments.append(
                    f'{cell_prefix} t="inlineStr"><is>{text_xml}</is></c>'
                )
        sheet_fragments.append("</row>")
    return make_xlsx_package("".join(sheet_fragments), "".join(shared_strings))


def sheet_rows(content: bytes) -> list[tuple]:
    """Parse the first sheet into ``(row_no, a_is_number, a, b, c, d)`` tuples using regexes."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return [(0, None, None, None, None, None)]
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    rows: dict[int, dict] = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    for column, row_no, attributes, inner_xml in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"], re.DOTALL
    ):
        row = rows.setdefault(int(row_no), {})
        row[column] = _strip_xml_tags(
            shared_strings[int(_strip_xml_tags(inner_xml))]
            if 't="s"' in attributes
            else inner_xml
        )
        row[f"{column} is number"] = "t=" not in attributes
    return [
        (n, row.get("A is number"), *map(row.get, "ABCD")) for n, row in rows.items()
    ]


def _strip_xml_tags(xml: str) -> str:
    return unescape(re.sub(r"<[^>]*>", "", xml))
