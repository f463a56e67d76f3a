"""Suspected duplicates: one patient's event reported under two case ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import metrics as M
from vigilframe.operators import normalize as N

#: Received dates of duplicates are at most so many days apart.
DAYS_APART = 30
#: So many terms at least are shared.
SHARED_TERMS = 2

AGE = ("patient_patientonsetage", "patient_patientonsetageunit")


def case_events(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """What duplicates are told by, of each case: sex, onset age (also as written), received date and distinct terms."""
    keys = [spec.report_col, spec.id_col]
    first = N.dedup_cases(listing.select(*dict.fromkeys([*keys, spec.order_col, *N.CASE_SOURCE_COLUMNS, *AGE])), spec)
    row = F.struct(spec.order_col, *N.CASE_SOURCE_COLUMNS).alias("_row")
    fields = first.select(*keys, *AGE, row).select(*keys, *AGE, *N.case_fields(F.col("_row"), spec))
    return fields.join(M.case_terms(N.reaction_table(listing, spec), spec), keys, "left").select(
        *keys, "first_row_no", "sex", "age_years", *AGE, "received_date", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))


def duplicate_cases(events: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Pairs of cases of a report with the same sex and onset age, close dates and mostly the same terms.

    A case travels once to the cases of its month and, as the earlier of a pair, to those of that month and
    the next, whatever the number of its terms. Each term sets one of 64 marks. A mark that only one case of
    a pair has stands for at least one term that the other lacks, so most pairs are ruled out by their
    marks, and terms are compared for the rest only.
    """
    rid, same = spec.report_col, [spec.report_col, "sex", *AGE]
    told = events.where((F.col("sex") != "unknown") & F.col("age_years").isNotNull() & F.col("received_date").isNotNull() & (F.size("terms") >= SHARED_TERMS))
    marks = F.expr("aggregate(terms, 0L, (marks, term) -> marks | shiftleft(1L, int(pmod(xxhash64(term), 64))))")
    month = F.floor(F.unix_date("received_date") / (DAYS_APART + 1))
    case = lambda side: [F.col(spec.id_col).alias(f"{side}_id"), F.col("received_date").alias(f"{side}_day"), F.col("terms").alias(f"{side}_terms"), marks.alias(f"{side}_marks")]
    earlier = told.select(*same, F.explode(F.array(month, month + 1)).alias("month"), *case("a"))
    later = told.select(*same, month.alias("month"), *case("b"))

    apart = F.date_diff("b_day", "a_day")
    in_order = (apart > 0) | ((apart == 0) & (F.col("a_id") < F.col("b_id")))
    sizes = F.size("a_terms") + F.size("b_terms")
    mostly_same = lambda n: (n >= SHARED_TERMS) & (3 * n >= sizes)
    within = lambda one, other: F.size(f"{one}_terms") - F.bit_count(F.col(f"{one}_marks").bitwiseAND(F.bitwise_not(f"{other}_marks")))
    met = earlier.join(later, [*same, "month"]).where((apart <= DAYS_APART) & in_order & mostly_same(within("a", "b")) & mostly_same(within("b", "a")))
    return met.withColumn("n", F.size(F.array_intersect("a_terms", "b_terms"))).where(mostly_same(F.col("n"))).select(
        rid, F.least("a_id", "b_id").alias("case_a"), F.greatest("a_id", "b_id").alias("case_b"), F.col("n").cast("long").alias("shared_terms"), apart.alias("days_apart"))
