"""The tables of a small report line by line, with bars and line breaks in their cells."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigilframe.operators import report as RP


def _lines(found):
    return [r.line for r in found.orderBy("block", "part", "ord").collect()]


def test_case_index(spark):
    ready = spark.createDataFrame([("R",)], "report_id string")
    specs = spark.createDataFrame([("R", ["no dose data"])], "report_id string, limitations array<string>")
    fields = "report_id string, ord long, safetyreportid string, received string, seriousness string, expedited string, sex string, age_bucket string, country string, reactions string"
    listing = spark.createDataFrame([("R", 1, "7", "2024-01-02", "serious", "yes", "male", "18-64", "A|B", "Rash\nred"), ("S", 1, *"abcdefgh"),
                                     ("R", 2, "8", "unknown", "serious", "no", "female", "unknown", "X", "Pain")], fields)
    assert _lines(RP.case_index_lines(ready, listing, specs)) == [
        "## Case Index", "", "| Case | Received | Seriousness | Expedited | Sex | Age group | Country | Reactions |", "| --- | --- | --- | --- | --- | --- | --- | --- |",
        r"| 7 | 2024-01-02 | serious | yes | male | 18-64 | A\|B | Rash red |", "| 8 | unknown | serious | no | female | unknown | X | Pain |",
        "", "Limitations of the data:", "- no dose data", ""]


def test_count_tables(spark):
    ready = spark.createDataFrame([("R",)], "report_id string")
    breakdowns = spark.createDataFrame([("R", "country", 1, "A|B", 1200), ("R", "outcome", 1, "fatal", 3)], "report_id string, dimension string, rank int, label string, n long")
    top = spark.createDataFrame([("R", 1, "Rash\r\nred", 5), ("R", 2, "Pain", 4)], "report_id string, rank int, term string, n_reactions long")
    months = spark.createDataFrame([("R", "2024-01", 5, 5), ("R", "2024-03", 2, -3)], "report_id string, month string, n_cases long, delta long")
    found = [line for line in _lines(RP.table_lines(ready, breakdowns, top, top.where(F.lit(False)), months)) if line.startswith("|") and "---" not in line]
    assert found == [r"| Country | Cases |", r"| A\|B | 1,200 |", "| Rank | Term | Reactions |", "| 1 | Rash red | 5 |", "| 2 | Pain | 4 |",
                     "| Outcome | Reactions |", "| fatal | 3 |", "| Month | Cases | Change |", "| 2024-01 | 5 | +5 |", "| 2024-03 | 2 | -3 |"]
