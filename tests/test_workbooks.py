"""Workbook rows hold every cell at its place, however the file writes it."""

from __future__ import annotations

import io
import zipfile

from tallyline.sources.workbooks import parse_xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, strings: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml", f'<x:workbook xmlns:x="{MAIN}" xmlns:r="{REL}"><x:sheets><x:sheet name="One" r:id="a"/></x:sheets></x:workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="worksheets/one.xml"/></Relationships>')
        book.writestr("xl/worksheets/one.xml", f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData>{rows}</x:sheetData></x:worksheet>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
    return buffer.getvalue()


def test_cells_of_all_kinds_keep_their_place():
    # Made up for this test: rich text, escaped characters, gaps, cells without a reference and empty ones.
    rows = (
        '<x:row r="3"><x:c r="B3" t="s"><x:v>0</x:v></x:c><x:c r="AA3"><x:v>1.50</x:v></x:c></x:row>'
        "<x:row><x:c/><x:c t='s'><x:v>1</x:v></x:c><x:c t='inlineStr'><x:is><x:t>a_x000A_b</x:t></x:is></x:c></x:row>"
        '<x:row r="8"><x:c r="A8"/><x:c r="B8"><x:v/></x:c></x:row>'
        "<x:row r='9'><x:c t='inlineStr'><x:is><x:r><x:t>in </x:t></x:r><x:r><x:t>parts</x:t></x:r></x:is></x:c><x:c t='inlineStr'><x:is/></x:c></x:row>"
    )
    strings = "<si><t> &lt;one&gt; </t></si><si><r><t>t</t></r><r><t>wo</t></r></si>"
    assert list(parse_xlsx(workbook(rows, strings))) == [
        ("One", 3, [None, " <one> ", *[None] * 24, "1.50"]),
        ("One", 2, [None, "two", "a\nb"]),
        ("One", 9, ["in parts", ""]),
    ]
