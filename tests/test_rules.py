"""Row-level rules by hand vectors, and the partition-independent ordinal."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from vigilframe.functions import display as D
from vigilframe.functions import listing as L
from vigilframe.operators import normalize as N
from vigilframe.operators.ranking import blocked_ordinal


def _eval(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_received_date(spark):
    got = _eval(spark, L.received_date(F.col("v")),
                ["20250115", " 20250115", "20250230", "00000101", "2025-01-15", "20250115.0",
                 "2025011", None])
    assert got == [datetime.date(2025, 1, 15)] * 2 + [None] * 6


def test_flags_are_case_sensitive_and_stripped(spark):
    assert _eval(spark, L.serious_norm(F.col("v")),
                 ["serious", "not serious", " serious ", "Serious", "non-serious", None]) == [
        "serious", "not_serious", "serious", "unknown", "unknown", "unknown"]
    assert _eval(spark, L.expedited_norm(F.col("v")), ["yes", "no ", "YES", "1", None]) == [
        "yes", "no", "unknown", "unknown", "unknown"]


def test_display_strings(spark):
    df = spark.createDataFrame([(1, 16), (0, 0), (999, 1000), (1023, 1024)], "s long, n long")
    got = [r[0] for r in df.select(D.fmt_pct(D.pct_value(F.col("s"), F.col("n")))).collect()]
    assert got == ["6.2%", "0.0%", "99.9%", "99.9%"]
    assert _eval(spark, D.fmt_count(F.col("v")), [1024, 7, 1234567], "v long") == [
        "1,024", "7", "1,234,567"]
    months = spark.createDataFrame([([("2025-03", 1, -2), ("2025-01", 3, 3)],)],
                                   "m array<struct<month:string,n:long,delta:long>>")
    assert months.select(D.fmt_months(F.col("m"))).first()[0] == "2025-01: 3 (+3), 2025-03: 1 (-2)"


def test_alignment_counts(spark):
    df = spark.createDataFrame(
        [(1, "r", "a,b,c", "x,y"), (2, "r", "a", "x,y"), (3, "r", "a,,b", "x,y"),
         (4, "r", None, None)],
        "row_no long, report_id string, patient_reaction_reactionmeddrapt string, "
        "patient_reaction_reactionoutcome string")
    rows = {r.row_no: r for r in N.align_outcomes(df).collect()}
    assert rows[1].outcomes == ["x", "y", "unknown"] and rows[1].padded == 1
    assert rows[2].outcomes == ["x"] and rows[2].dropped == 1 and not rows[2].aligned
    assert rows[3].terms == ["a", "b"] and rows[3].aligned
    assert rows[4].terms == [] and rows[4].aligned


def test_blocked_ordinal_equals_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("g"), (F.col("id") * 13 % 100003).alias("k"))
    got = blocked_ordinal(df, ["g"], "k", "ord", block=64)
    want = df.withColumn("ord", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_token_split_equals_split_then_strip(spark):
    rng = random.Random(11)
    alphabet = ["a", "b", "é", " ", ",", ",", "\t", "\n", " ", "　"]
    cells = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))
             for _ in range(600)] + [None, "", ",", " , ", "a,,b"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", L.split_tokens(F.col("v")).alias("t")).collect()}
    for i, c in enumerate(cells):
        want = [p.strip() for p in (c or "").split(",")]
        assert got[i] == [p for p in want if p], repr(c)
