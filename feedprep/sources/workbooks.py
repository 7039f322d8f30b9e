"""Spreadsheet workbooks (.xlsx) read as Spark tables.

An .xlsx file is zipped XML that can't be split, so one task opens a whole
file. It only hands on what the sheets hold: blocks of sheet rows with their
raw cells, next to the sheet's header texts. Matching headers to columns,
typing cells, dates of both date systems, missing columns and rejected cells
are column expressions on those blocks. The headers travel with each block, so
no join or shuffle puts rows together.
"""

from __future__ import annotations

import io
import logging
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.session import limit_batch_bytes
from feedprep.sources.tables import read_table

log = logging.getLogger("feedprep")

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
#: What a column's cells hold. Text columns take any cell as its text.
TEXT, NUMBER, DATE = "text", "number", "date"
#: Sheet rows that leave a workbook together.
BLOCK_ROWS = 1000

# A filled cell holds a text, or the day count of a date; numbers have both forms.
_CELL = pa.struct([("text", pa.string()), ("number", pa.float64()), ("days", pa.float64())])
_BLOCK = [
    ("_sheet", pa.string()),
    ("block", pa.int32()),
    ("from_1904", pa.bool_()),
    ("headers", pa.list_(pa.string())),
    ("rows", pa.list_(pa.struct([("sheet_row", pa.int64()), ("cells", pa.list_(_CELL))]))),
    ("_error", pa.string()),
]
_BLOCK_DDL = (
    "_sheet string, block int, from_1904 boolean, headers array<string>, "
    "rows array<struct<sheet_row: bigint, cells: array<struct<text: string, number: double, days: double>>>>, _error string"
)
_REJECTS = "array<struct<column: string, text: string>>"


def _text(el) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), "".join(t.text or "" for t in el.iter(f"{_NS}t")))


def _column_index(ref: str) -> int:
    n = 0
    for letter in ref.rstrip("0123456789"):
        n = n * 26 + ord(letter) - 64
    return n - 1


class _Workbook:
    """The parts of an opened file that its cells refer to."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        shared = self._xml("xl/sharedStrings.xml").iter(f"{_NS}si") if "xl/sharedStrings.xml" in names else []
        self.shared = [_text(si) for si in shared]
        book = self._xml("xl/workbook.xml")
        pr = book.find(f"{_NS}workbookPr")
        self.from_1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = self._xml("xl/_rels/workbook.xml.rels").iter(f"{_PKG_REL}Relationship")
        targets = {r.get("Id"): r.get("Target").lstrip("/").removeprefix("xl/") for r in rels}
        self.sheets = {s.get("name"): f"xl/{targets[s.get(f'{_REL_NS}id')]}" for s in book.iter(f"{_NS}sheet")}
        self.date_styles = self._date_styles() if "xl/styles.xml" in names else set()

    def _xml(self, part: str):
        return ET.fromstring(self.zip.read(part))

    def _date_styles(self) -> set[int]:
        styles = self._xml("xl/styles.xml")
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iter(f"{_NS}numFmt")}
        # Quoted text and bracketed colours in a format code are no date letters.
        codes = {i: re.sub(r'"[^"]*"|\[[^\]]*\]', "", code) for i, code in custom.items()}
        dates = _DATE_FORMAT_IDS | {i for i, code in codes.items() if re.search(r"[dyhs]", code, re.I)}
        formats = styles.iterfind(f"{_NS}cellXfs/{_NS}xf")
        return {i for i, xf in enumerate(formats) if int(xf.get("numFmtId", "0")) in dates}

    def cell(self, c) -> dict | None:
        kind, value = c.get("t", "n"), c.findtext(f"{_NS}v")
        if kind == "inlineStr":
            node = c.find(f"{_NS}is")
            return None if node is None else {"text": _text(node)}
        if not value:
            return None
        if kind == "n":
            number = float(value)
            if int(c.get("s", "0")) in self.date_styles:
                return {"days": number}
            whole = number.is_integer() and abs(number) < 2**53
            return {"text": str(int(number)) if whole else repr(number), "number": number}
        if kind == "s":
            return {"text": self.shared[int(value)]}
        if kind == "b":
            return {"text": "TRUE" if value == "1" else "FALSE"}
        return {"text": value}

    def rows(self, sheet: str) -> Iterator[tuple[int, dict]]:
        """Number and cells (by column) of each row, read as it is needed."""
        with self.zip.open(self.sheets[sheet]) as f:
            for _, el in ET.iterparse(f):
                if el.tag == f"{_NS}row":
                    cells = enumerate(el.iterfind(f"{_NS}c"))
                    yield int(el.get("r", "0")), {_column_index(c.get("r")) if c.get("r") else i: self.cell(c) for i, c in cells}
                    el.clear()


def _blocks(content: bytes, sheets: Sequence[str] | None) -> Iterator[dict]:
    """Blocks of the wanted sheets; what can't be read is a block with ``_error``."""
    try:
        book = _Workbook(content)
    except Exception as exc:  # a file that is not a readable workbook
        yield {"_error": f"unreadable workbook: {exc}"}
        return
    for sheet in list(book.sheets)[:1] if sheets is None else sheets:
        if sheet not in book.sheets:
            yield {"_sheet": sheet, "_error": "sheet not found"}
            continue
        block = {"_sheet": sheet, "block": 0, "from_1904": book.from_1904, "headers": [], "rows": []}
        try:
            for number, cells in book.rows(sheet):
                if not block["headers"]:  # the first filled row
                    if any(cells.values()):
                        block["headers"] = [(cells.get(i) or {}).get("text") for i in range(max(cells) + 1)]
                    continue
                row = [cells.get(i) for i in range(len(block["headers"]))]
                block["rows"].append({"sheet_row": number, "cells": row})
                if len(block["rows"]) == BLOCK_ROWS:
                    yield block
                    block = block | {"block": block["block"] + 1, "rows": []}
            yield block
        except Exception as exc:  # a damaged sheet is reported, the others kept
            yield block
            yield {"_sheet": sheet, "_error": f"unreadable sheet: {exc}"}


def _read_blocks(files: DataFrame, sheets: Sequence[str] | None) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([("file_id", batch.schema.field(0).type), *_BLOCK])
            for file_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                for block in _blocks(content.as_py() or b"", sheets):
                    yield pa.RecordBatch.from_pylist([{"file_id": file_id, **block}], schema)

    id_type = files.schema["file_id"].dataType.simpleString()
    return limit_batch_bytes(files).select("file_id", "content").mapInArrow(read, f"file_id {id_type}, {_BLOCK_DDL}")


def normalized_header(header: Column) -> Column:
    """Lower case, each run of characters other than letters and digits
    turned into ``_``, then trimmed of ``_``."""
    return F.btrim(F.regexp_replace(F.lower(header), "[^0-9a-z]+", "_"), F.lit("_"))


def _moment(days: Column, unit: str, per_day: int) -> Column:
    """The wall-clock time of a date cell, to the nearest ``unit``."""
    start = F.when(F.col("from_1904"), F.expr("TIMESTAMP_NTZ'1904-01-01'")).otherwise(F.expr("TIMESTAMP_NTZ'1899-12-30'"))
    return F.timestamp_add(unit, F.rint(days * per_day).cast("long"), start)


def scan_typed_sheets(
    files: DataFrame, kinds: dict[str, str], sheets: Sequence[str] | None = None, required: Sequence[str] = ()
) -> DataFrame:
    """Typed rows of the workbooks in ``files`` (file_id; content, the bytes
    of an .xlsx file), from the named sheets or each workbook's first.

    ``kinds`` says for each wanted column what its cells hold. Columns are
    found by their normalised header, in any order; of equal headers the first
    counts. There is one row per sheet row below the headers, with file_id,
    _sheet and sheet_row, the columns (empty and absent cells null) and
    ``_rejects``, the filled cells of another kind (null in their column).
    Dates are wall-clock times; as text they read ``yyyy-MM-dd HH:mm:ss``.

    A file or sheet that can't be read, or a sheet without a ``required``
    column, is one row with ``_error``.
    """
    blocks = _read_blocks(files, sheets).withColumn("names", F.transform("headers", normalized_header))
    if required:
        absent = F.array_except(F.array(*map(F.lit, required)), "names")
        blocks = blocks.withColumn("absent", F.when(F.size(absent) > 0, F.array_join(absent, ", ")))
        blocks = blocks.where("absent IS NULL OR block = 0").withColumns(
            {
                "_error": F.coalesce("_error", F.concat(F.lit("missing required columns: "), "absent")),
                "rows": F.when(F.col("absent").isNull(), F.col("rows")),
            }
        )
    # Positions are looked up once per block, before its rows are taken apart.
    places = [F.array_position("names", name).cast("int").alias(f"place_{i}") for i, name in enumerate(kinds)]
    rows = blocks.select("file_id", "_sheet", "from_1904", "_error", *places, F.explode_outer("rows").alias("row"))
    rows = rows.where("row IS NOT NULL OR _error IS NOT NULL")

    columns, rejects = [], []
    for i, (name, kind) in enumerate(kinds.items()):
        cell = F.get("row.cells", F.col(f"place_{i}") - 1)
        text = F.coalesce(cell["text"], _moment(cell["days"], "SECOND", 86_400).cast("string"))
        values = {TEXT: text, NUMBER: cell["number"], DATE: _moment(cell["days"], "MILLISECOND", 86_400_000)}
        columns.append(values[kind].alias(name))
        if kind != TEXT:
            wrong = text.isNotNull() & values[kind].isNull()
            rejects.append(F.when(wrong, F.struct(F.lit(name).alias("column"), text.alias("text"))))
    rejected = F.array_compact(F.array(*rejects)) if rejects else F.array()
    return rows.select("file_id", "_sheet", "row.sheet_row", *columns, rejected.cast(_REJECTS).alias("_rejects"), "_error")


def typed_sheet_rows(decoded: DataFrame, what: str, shown: int = 20) -> DataFrame:
    """The rows of a written ``scan_typed_sheets`` result, after logging what
    it left out: files and sheets that can't be read, and rejected cells."""
    for found in (skipped_sheets(decoded), rejected_cells(decoded)):
        for row in found.limit(shown).collect():
            log.warning("%s: left out %s", what, row.asDict())
        log.info("%s: %d left out of %s", what, found.count(), found.columns)
    return decoded.where(F.col("_error").isNull()).drop("_error", "_rejects")


def skipped_sheets(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("_error").isNotNull()).select("file_id", "_sheet", F.col("_error").alias("reason"))


def rejected_cells(decoded: DataFrame) -> DataFrame:
    return decoded.select("file_id", "_sheet", "sheet_row", F.inline("_rejects"))


def workbook_folder(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The workbooks under ``path``: file_id (the file's path) and content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(F.col("path").alias("file_id"), "content")


def workbook_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The intake folder's workbooks of one kind: file_id and content."""
    files = read_table(spark, root, "workbook_files").where(F.col("kind") == kind)
    return files.select("file_id", F.unbase64("content").alias("content"))
