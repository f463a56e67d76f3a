"""Suspected duplicates equal those of a comparison of all pairs."""

from __future__ import annotations

import collections
import datetime
import itertools
import random

from vigilframe.operators import duplicates as DU
from vigilframe.tables import read_table

EVENTS = ("report_id string, safetyreportid string, sex string, age_years double, patient_patientonsetage string, "
          "patient_patientonsetageunit string, received_date date, terms array<string>")


def _pairs(rows):
    found, alike = [], collections.defaultdict(list)
    for row in rows:
        alike[row[0], row[2]].append(row)
    for a, b in itertools.chain.from_iterable(itertools.combinations(sorted(rows, key=lambda r: r[1]), 2) for rows in alike.values()):
        if a[2] != "unknown" and None not in (a[3], b[3], a[6], b[6]) and a[4:6] == b[4:6] and abs((a[6] - b[6]).days) <= 30:
            shared, every = len(set(a[7]) & set(b[7])), len(set(a[7]) | set(b[7]))
            if shared >= 2 and 2 * shared >= every:
                found.append((a[0], a[1], b[1], shared, abs((a[6] - b[6]).days)))
    return sorted(found)


def test_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    day = lambda: None if draw.random() < 0.05 else datetime.date(2024, 1, 1) + datetime.timedelta(draw.randrange(120))
    rows = []
    for i in range(500):
        age = draw.choice(["40", "40.0", None])
        rows.append((draw.choice("AB"), f"c{i}", draw.choice(["male", "female", "unknown"]), age and 40.0, age, age and "year", day(),
                     draw.sample("abcdefgh", draw.randrange(7))))
    got = DU.duplicate_cases(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, got)) == _pairs(rows) and len(got) > 100
    assert DU.duplicate_cases(spark.createDataFrame([], EVENTS)).collect() == []


def test_duplicates_in_a_listing(spark, odd):
    events = DU.case_events(read_table(spark, odd, "line_listing"))
    rows = [tuple(r) for r in events.drop("first_row_no").collect()]
    assert sorted(map(tuple, DU.duplicate_cases(events).collect())) == _pairs(rows)


def test_cases_travel_whatever_their_terms(spark):
    cases = spark.range(400).selectExpr("'A' AS report_id", "cast(id AS string) AS safetyreportid", "'male' AS sex", "40.0D AS age_years", "'40' AS patient_patientonsetage",
                                        "'year' AS patient_patientonsetageunit", "date'2024-01-01' AS received_date", "transform(sequence(1, 20), i -> concat(id, '-', i)) AS terms")
    found = DU.duplicate_cases(cases)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 0
    assert plan.count("Exchange hashpartitioning") <= 2
