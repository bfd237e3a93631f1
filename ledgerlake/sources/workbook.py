"""Spreadsheet workbooks (``.xlsx``) read as tables.

Workbooks are zip archives of XML parts, given as rows of path and content
(:func:`workbook_files`); each file is unzipped in one task by :func:`_cells_of_files`
(``mapInPandas``), which streams the first sheet's XML and emits one row per
cell: ``(file, sheet_row, col, text)``. Everything after that is Spark: the
header row (the first row after the skipped title rows) names the columns by
a join on (file, col), and the cells of each data row are pivoted into one
row per sheet row. Only the header labels -- a handful of names -- are
gathered to fix the pivot's columns.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


STRINGS = "xl/sharedStrings.xml"
NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
SHEET_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
CELL_SCHEMA = "file string, sheet_row long, col int, text string"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if STRINGS not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read(STRINGS))
    return ["".join(t.text or "" for t in si.iter(f"{NS}t")) for si in root.iter(f"{NS}si")]


def first_sheet(book: zipfile.ZipFile) -> str:
    """The part that holds the first sheet, as the workbook orders them."""
    sheet = next(ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{NS}sheet"))
    parts = {x.get("Id"): x.get("Target") for x in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    return posixpath.join("/xl", parts[sheet.get(SHEET_RELATION)])[1:]


def workbook_cells(path: str, content: bytes) -> Iterator[tuple[str, int, int, str | None]]:
    """Cells of the first sheet of one workbook: (file, row, column, text)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        with book.open(first_sheet(book)) as sheet:
            for _, cell in ElementTree.iterparse(sheet):
                if cell.tag != f"{NS}c":
                    continue
                ref, kind = cell.get("r"), cell.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{NS}t"))
                else:
                    v = cell.find(f"{NS}v")
                    text = None if v is None else v.text
                    if kind == "s" and text is not None:
                        text = strings[int(text)]
                row = int(re.search(r"\d+", ref).group(0))
                yield path, row, _col_index(ref), text
                cell.clear()


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [c for path, content in zip(batch["path"], batch["content"])
                for c in workbook_cells(path, bytes(content))]
        yield pd.DataFrame(rows, columns=["file", "sheet_row", "col", "text"])


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """The ``.xlsx`` files under ``path``: path and content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")


def read_cells(files: DataFrame) -> DataFrame:
    """Every cell of the first sheet of each workbook."""
    # Ship this module's parsing code with the task, so workers need not have
    # the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("path", "content").mapInPandas(_cells_of_files, CELL_SCHEMA)


def read_workbooks(files: DataFrame, skip_rows: int = 3) -> DataFrame:
    """Workbooks as one table: title rows skipped, the next row is the header.

    Adds ``source_path`` and ``row_no`` (the data row's position in its file,
    1 for the first row after the header). All values are text.
    """
    cells = read_cells(files).persist()
    header_row = skip_rows + 1
    header = (cells.where(F.col("sheet_row") == header_row)
              .select("file", "col", F.trim("text").alias("name")).where(F.col("name").isNotNull()))
    names = [r["name"] for r in header.select("name", "col").groupBy("name").agg(F.min("col").alias("col"))
             .orderBy("col").collect()]
    data = (cells.where(F.col("sheet_row") > header_row)
            .join(header, ["file", "col"])
            .groupBy(F.col("file").alias("source_path"), (F.col("sheet_row") - header_row).alias("row_no"))
            .pivot("name", names).agg(F.first("text")))
    return data.select("source_path", "row_no", *names)
