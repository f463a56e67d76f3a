"""Landed files: cell readers, rejects, fingerprints, ingestion and report text output."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

import pandas as pd
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from vigilframe import jobs
from vigilframe.sources import  files_sql, sinks
from vigilframe.tables import run_folder


def _workbook(rows: list[list[object]]) -> bytes:
    strings: list[str] = []
    body = []
    for r, row in enumerate(rows, start=1):
        cells_xml = []
        for c, value in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if value is None:
                continue
            if isinstance(value, str):
                strings.append(value)
                cells_xml.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells_xml.append(f'<c r="{ref}"><v>{value}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells_xml)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" '
                                      f'sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def test_scan_csv_equals_pandas(spark, small):
    files = pd.read_parquet(os.path.join(small, "listing_files.parquet"))
    want = set()
    for r in files.itertuples():
        if not r.path.lower().endswith(".csv") or r.length == 0:
            continue
        try:
            df = pd.read_csv(io.BytesIO(r.content), dtype=str, encoding="utf-8-sig")
        except (UnicodeDecodeError, pd.errors.ParserError):
            continue
        for i, row in enumerate(df.itertuples(index=False), start=1):
            want |= {(r.file_id, i, c, None if pd.isna(v) else v) for c, v in zip(df.columns, row)}
    got = {(x.file_id, x.row_in_file, x.column, x.value)
           for x in jobs.scan_csv(spark, small).collect()}
    assert got == want


def test_report_text_round_trip(spark, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_LINES_PER_FILE", 7)
    lines = spark.createDataFrame(
        [("A", 0, 0, i, f"line {i}" if i % 3 else "") for i in range(50)]
        + [("B", 1, 2, 7, "only line of B"), ("B", 0, 0, 1, "first of B")],
        "report_id string, block int, part int, ord bigint, line string")
    out = run_folder(spark, "test_report_text")
    sinks.write_reports(lines, out, partitions=4)
    sinks.write_reports(lines, out, partitions=3)
    back = sinks.read_reports(spark, out).orderBy("report_id", "line_no").collect()
    a = [r.line for r in back if r.report_id == "A"]
    assert a == [f"line {i}" if i % 3 else "" for i in range(50)]
    assert [r.line for r in back if r.report_id == "B"] == ["first of B", "only line of B"]


def test_long_report_comes_back_in_order_from_several_splits(spark):
    lines = spark.range(60_000).select(
        F.lit("A").alias("report_id"), F.lit(0).alias("block"), F.lit(0).alias("part"), F.col("id").alias("ord"),
        F.concat("id", F.when(F.col("id") % 7 == 0, F.lit("\r")).otherwise("")).alias("line"))
    out = run_folder(spark, "test_long_report")
    sinks.write_reports(lines, out, partitions=2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        back = [r.line for r in sinks.read_reports(spark, out).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert back == [f"{i}\r" if i % 7 == 0 else str(i) for i in range(60_000)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_write_reports_reads_back_every_text_in_order(spark, request, folder):
    tables = request.getfixturevalue(folder)
    nar = pd.read_parquet(os.path.join(tables, "narratives.parquet"))
    nar = nar[nar.text.notna()].sort_values(["generated_at", "narrative_id"], kind="stable")
    want: dict[str, list[str]] = {}
    for r in nar.itertuples():
        want.setdefault(r.report_id, []).extend(r.text.split("\n"))
    got: dict[str, list[str]] = {}
    for r in jobs.write_reports(spark, tables).orderBy("report_id", "line_no").collect():
        got.setdefault(r.report_id, []).append(r.line)
    assert got == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_dataset_fingerprint_matches_duckdb(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.dataset_fingerprint(spark, tables), tables, files_sql.DATASET_FINGERPRINT)
