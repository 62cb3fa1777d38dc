"""Uploaded workbooks: decode to cells, split forms into header and lines.

``workbook_cells`` reads every ``.xlsx`` file of a folder with Spark's
``binaryFile`` source and decodes the first sheet inside ``mapInPandas`` on the
executors (a workbook is a zip of XML parts; the standard library reads it).
``sheet_split`` turns a cell table ``(file_path, folder, sheet_row,
sheet_col, value)`` into one header row per form and one row per line by the
layout of the form's folder, with one aggregation - no per-file loop.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.sources.sinks import cut_lineage

# Form layouts: folder -> (header rows in column B, first line row, line columns).
LAYOUTS = {
    "purchase_order": (5, 7, 5),
    "transfer": (5, 7, 3),
    "promotion": (7, 9, 4),
    "product": (0, 2, 5),
    "vendor": (0, 2, 1),
    "attendance": (0, 2, 13),
}


def layouts_df(spark: SparkSession) -> DataFrame:
    rows = [(k, *v) for k, v in LAYOUTS.items()]
    return spark.createDataFrame(rows, "folder string, header_rows int, line_start int, line_cols int")


def form_files(cells: DataFrame) -> DataFrame:
    """One row per uploaded form with who sent it, from where and when."""
    return cells.groupBy("file_path", "folder").agg(
        F.min("submitted_by").alias("submitted_by"),
        F.min("submitter_branch_id").alias("submitter_branch_id"),
        F.min("uploaded_at").alias("uploaded_at"))


def _cell(i: int, row_cond=None):
    cond = F.col("sheet_col") == i
    if row_cond is not None:
        cond = cond & row_cond
    return F.max(F.when(cond & (F.col("value") != ""), F.col("value")))


def sheet_split(cells: DataFrame) -> DataFrame:
    """Split each form into a 'header' row (column B values of the header
    rows, NULL where empty; an empty array without a header) and 'line'
    rows (each sheet row at or after the first line row with a non-empty
    line cell; its line columns in order, NULL where empty).

    Repeated copies of one cell collapse in the aggregation. The layout
    table is one row per folder and is broadcast.
    """
    header_rows, _, columns = map(max, zip(*LAYOUTS.values()))
    lay = F.broadcast(layouts_df(cells.sparkSession))
    c = cells.select("file_path", "folder", "sheet_row", "sheet_col", "value")
    rows = c.groupBy("file_path", "folder", "sheet_row").agg(
        *[_cell(i).alias(f"c{i}") for i in range(1, columns + 1)])
    lines = (rows.join(lay, "folder")
             .filter(F.col("sheet_row") >= F.col("line_start"))
             .withColumn("fields", F.slice(F.array(*[F.col(f"c{i}") for i in range(1, columns + 1)]),
                                           1, F.col("line_cols")))
             .filter(F.exists("fields", lambda x: x.isNotNull()))
             .select("file_path", "folder", F.lit("line").alias("section"), "sheet_row", "fields"))
    head = c.groupBy("file_path", "folder").agg(
        *[_cell(2, F.col("sheet_row") == r).alias(f"h{r}") for r in range(1, header_rows + 1)])
    header = (head.join(lay, "folder")
              .withColumn("fields", F.when(F.col("header_rows") > 0, F.slice(
                  F.array(*[F.col(f"h{r}") for r in range(1, header_rows + 1)]), 1, F.col("header_rows")))
                  .otherwise(F.array().cast("array<string>")))
              .select("file_path", "folder", F.lit("header").alias("section"),
                      F.lit(1).alias("sheet_row"), "fields"))
    return header.unionByName(lines)


def field(i: int, col: str = "fields"):
    """1-based field of a form row, NULL when absent."""
    return F.try_element_at(F.col(col), F.lit(i))


# --- workbook decoding -----------------------------------------------------

CELL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("sheet_col", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("error", T.StringType()),
])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Number formats every workbook has: dates, and times of day.
_DATE_FORMATS, _TIME_FORMATS = {14, 15, 16, 17, 22}, {18, 19, 20, 21, 45, 46, 47}
# Parts of a number format that are not codes: brackets, quoted text, escaped characters.
_LITERALS = re.compile(r'\[[^\]]*\]|"[^"]*"|\\.|_.|\*.')


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _number_text(raw: str) -> str:
    """Shortest decimal form of a stored number, never with an exponent."""
    text = format(Decimal(repr(float(raw))), "f")
    return (text.rstrip("0").rstrip(".") if "." in text else text) or "0"


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> dict[int, str]:
    """Cell styles that show a number as a ``date`` or as a ``time`` of day."""
    if "xl/styles.xml" not in z.namelist():
        return {}
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.findall("m:numFmts/m:numFmt", _NS):
        code = nf.get("formatCode", "").lower()
        elapsed = re.search(r"\[(h+|m+|s+)\]", code)
        code = _LITERALS.sub("", code).split(";")[0]
        custom[int(nf.get("numFmtId"))] = "date" if "y" in code or "d" in code else "time" if elapsed or "h" in code else None
    dates = {}
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        kind = "date" if fid in _DATE_FORMATS else "time" if fid in _TIME_FORMATS else custom.get(fid)
        if kind:
            dates[i] = kind
    return dates


def decode_first_sheet(content: bytes) -> list[tuple[int, int, str]]:
    """Non-empty cells ``(row, col, text)`` of a workbook's first sheet:
    text as stored, numbers in shortest form (integers without a fraction),
    date-formatted numbers as ``yyyy-MM-dd``, times of day as ``HH:MM``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        dates = _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    out = []
    for c in sheet.iter(f"{{{_NS['m']}}}c"):
        m = _REF.fullmatch(c.get("r", ""))
        if not m:
            continue
        col, row = _col_number(m.group(1)), int(m.group(2))
        kind = c.get("t", "n")
        v = c.find("m:v", _NS)
        if kind == "inlineStr":
            text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
        elif v is None or v.text is None:
            continue
        elif kind == "s":
            text = shared[int(v.text)]
        elif kind in ("str", "e"):
            text = v.text
        elif kind == "b":
            text = "TRUE" if v.text == "1" else "FALSE"
        elif dates.get(int(c.get("s", "0"))) == "time":
            minutes = round(float(v.text) % 1 * 1440) % 1440
            text = f"{minutes // 60:02d}:{minutes % 60:02d}"
        elif int(c.get("s", "0")) in dates:
            text = (_dt.date(1899, 12, 30) + _dt.timedelta(days=int(float(v.text)))).isoformat()
        else:
            text = _number_text(v.text)
        if text != "":
            out.append((row, col, text))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        recs = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rel = path.split(root, 1)[1].lstrip("/") if root in path else path
            try:
                for row, col, text in decode_first_sheet(bytes(content)):
                    recs.append((rel, row, col, text, None))
            except Exception as exc:  # a file that is not a readable workbook becomes a reject row
                recs.append((rel, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(recs, columns=["file", "sheet_row", "sheet_col", "value", "error"])


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Cells and reject rows of every file under ``folder`` (recursively).

    Files are read as binary rows and decoded per Arrow batch on the
    executors; each workbook is decoded whole by one task (a workbook is one
    uploaded form, bounded by the upload size).
    """
    root = folder.rstrip("/")
    root_key = root.split(":", 1)[1] if root.startswith("file:") else root
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root).select("path", "content"))
    return files.mapInPandas(lambda it: _decode_batches(it, root_key), CELL_SCHEMA)


def workbook_cells(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(cells, rejects)`` of the workbooks in ``folder``. The folder is
    decoded once: the decoded rows are written to the shared folder and both
    results read that table."""
    decoded = cut_lineage(spark, read_workbooks(spark, folder), "workbook-cells")
    cells = decoded.filter(F.col("error").isNull()).drop("error")
    rejects = decoded.filter(F.col("error").isNotNull()).select("file", F.col("error").alias("reason"))
    return cells, rejects
