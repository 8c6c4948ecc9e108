"""Reading workbooks (.xlsx, some packed in .zip archives): price sheets by cell, exports by header row.

Spark has no workbook source, so files are loaded with the ``binaryFile``
source and parsed inside tasks by ``mapInPandas``: one file per row, files
spread over tasks, nothing gathered on the driver.  Parsing uses only the
standard library (``zipfile`` and ``xml.etree``), a sheet row at a time, and handles
shared strings, inline strings, rich-text runs, escaped characters and sparse
cells.  Convert once to Parquet and read that afterwards.
"""

from __future__ import annotations

import functools
import io
import itertools
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyline.schemas import PRICE_CELLS

WIDTH = 11  # columns A to K of a price sheet
CHUNK = 10_000  # records handed to Spark at once
_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ROW, _CELL, _VALUE, _INLINE, _PLAIN = (f"{{{_NS['m']}}}{name}" for name in ("row", "c", "v", "is", "t"))
# A character that XML cannot hold, or "_" before text that looks like such an escape.
_ESCAPED = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


@functools.cache
def _column_of(letters: str) -> int:
    """The place of a column from its letters: 0 for A."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """All text of a string item: plain <t> or the runs of rich text."""
    text = node[0].text or "" if len(node) == 1 and node[0].tag == _PLAIN else "".join(t.text or "" for t in node.iter(_PLAIN))
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _sheet_paths(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    out = []
    for sheet in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(_INLINE)
        return None if node is None else _text(node)
    v = c.find(_VALUE)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def _sheet_rows(sheet, shared: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cells up to the last one present) of every sheet row with a non-empty cell, read as a stream."""
    count = 0
    for _, node in ET.iterparse(sheet):  # several elements for each cell: only whole rows are looked at
        if node.tag != _ROW:
            continue
        count += 1
        row_no = int(node.get("r") or count)
        cells: list[str | None] = []
        place = 0
        for c in node:
            if c.tag != _CELL:
                continue
            ref = c.get("r")
            col = _column_of(ref.rstrip("0123456789")) if ref else place
            if col >= len(cells):
                cells += [None] * (col + 1 - len(cells))
            cells[col] = _cell_value(c, shared)
            place += 1
        node.clear()  # cells already read are let go
        if any(x is not None for x in cells):
            yield row_no, cells


def parse_xlsx(data: bytes, sheets: int | None = None) -> Iterator[tuple[str, int, list[str | None]]]:
    """(sheet, row number, cells) of the non-empty rows of a workbook's sheets, or of its first ``sheets``."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        shared = _shared_strings(book)
        for name, path in _sheet_paths(book)[:sheets]:
            with book.open(path) as sheet:
                for row_no, cells in _sheet_rows(sheet, shared):
                    yield name, row_no, cells


def workbooks_in(path: str, data: bytes) -> Iterator[tuple[str, bytes]]:
    """(place, content) of a workbook file, or of each workbook in a zip archive."""
    if path.lower().endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            for member in sorted(archive.namelist()):
                if member.lower().endswith(".xlsx"):
                    yield f"{path}/{member}", archive.read(member)
    else:
        yield path, data


def parse_file(path: str, data: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """The price rows of a workbook file or archive: cells A to K, those that are missing as null."""
    for _, content in workbooks_in(path, data):
        for sheet, row_no, cells in parse_xlsx(content):
            wide = (cells + [None] * WIDTH)[:WIDTH]
            if any(x is not None for x in wide):
                yield sheet, row_no, wide


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [r for path, content in zip(batch["path"], batch["content"]) for r in parse_file(path, bytes(content))]
        yield pd.DataFrame(rows, columns=["sheet", "row_no", "cells"])


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of every .xlsx and .zip file under ``folder``."""
    # Ship the parser with the task, so executors need no installed copy of this module.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{xlsx,zip}")
        .load(folder)
        .select("path", "content")
    )


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of every price workbook under ``folder``: (sheet, row_no, cells A..K)."""
    return workbook_files(spark, folder).mapInPandas(_parse_batches, PRICE_CELLS)


def _by_header(place: str, data: bytes, headers: list[str]) -> Iterator[list[str | None]]:
    """[origin, missing headers, a value for each header] of each record below the first sheet's header row."""
    rows = parse_xlsx(data, sheets=1)
    _, _, names = next(rows, (None, None, []))
    missing = [h for h in headers if h not in names]
    if missing:
        yield [place, ", ".join(missing), *[None] * len(headers)]
        return
    columns = [names.index(h) for h in headers]
    for _, row_no, cells in rows:
        yield [f"{place}:{row_no}", None, *(cells[c] if c < len(cells) else None for c in columns)]


def read_by_header(spark: SparkSession, folder: str, headers: list[str]) -> DataFrame:
    """Records of all workbooks under ``folder``, found by the header row of each one's first sheet, as text.

    Columns: origin (file and row, different for every record), missing, and one for each of ``headers``.  Other
    columns are ignored, and each file may order them its own way.  A file that lacks headers yields one row
    that names them in ``missing``; a file with nothing below its headers yields none.
    """
    names = ["origin", "missing", *headers]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for place, data in workbooks_in(path, bytes(content)):
                    records = _by_header(place, data, headers)
                    while chunk := list(itertools.islice(records, CHUNK)):
                        yield pd.DataFrame(chunk, columns=names, dtype=object)

    schema = StructType([StructField(n, StringType()) for n in names])
    return workbook_files(spark, folder).mapInPandas(parse, schema)
