"""From landed files to report texts, on a few files made up for the test."""

from __future__ import annotations

import datetime
import hashlib
from vigilframe.sources import sinks
from vigilframe.tables import run_folder


def _files(spark, rows):
    time = lambda day: datetime.datetime(2025, 1, day, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame(
        [(i, report, f"/landing/{name}", time(day), len(data), bytearray(data)) for i, report, name, day, data in rows],
        "file_id long, report_id string, path string, modification_time timestamp, length long, content binary")


def test_report_no_longer_written_is_not_current(spark):
    lines = spark.createDataFrame([("A", 0, 0, 1, "a"), ("B", 0, 0, 1, "b")], "report_id string, block int, part int, ord long, line string")
    out = run_folder(spark, "test_current_reports")
    sinks.write_reports(lines, out)
    sinks.write_reports(lines.where("report_id = 'B'"), out)
    assert [r.report_id for r in sinks.read_reports(spark, out).collect()] == ["B"]
    sinks.write_reports(lines.where("false"), out)
    assert sinks.read_reports(spark, out).collect() == []
