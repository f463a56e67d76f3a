"""Tables that drug-safety reviewers read beside the report: reactions by quarter, and cases marked less serious than their rows say."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import normalize as N


def interval_tabulation(reactions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Reaction rows per report, calendar quarter and term, in the quarter and up to its end, all and serious.

    Each quarter in which a report has dated reactions lists every term that it has had by then.
    Rows are counted by term and quarter first; a term then meets the quarters of its report, which
    are few whatever the size of the listing.
    """
    rid = spec.report_col
    quarter = F.concat(F.year("received_date").cast("string"), F.lit("-Q"), F.quarter("received_date").cast("string"))
    counts = reactions.where(F.col("received_date").isNotNull()).groupBy(rid, quarter.alias("quarter"), "term").agg(
        F.count("*").alias("n"), F.count_if(F.col("serious_norm") == "serious").alias("serious"))
    quarters = counts.groupBy(rid).agg(F.array_sort(F.collect_set("quarter")).alias("quarters"))
    terms = counts.groupBy(rid, "term").agg(F.map_from_entries(F.collect_list(F.struct("quarter", F.struct("n", "serious")))).alias("found"), F.min("quarter").alias("first"))
    listed = terms.join(quarters, rid).select(rid, "term", "found", F.explode(F.filter("quarters", lambda q: q >= F.col("first"))).alias("quarter"))
    own = lambda name: F.coalesce(F.col("found")[F.col("quarter")][name], F.lit(0))
    so_far = Window.partitionBy(rid, "term").orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    return listed.select(rid, "quarter", "term", own("n").alias("n_reactions"), own("serious").alias("n_serious")).select(
        "*", F.sum("n_reactions").over(so_far).alias("cum_reactions"), F.sum("n_serious").over(so_far).alias("cum_serious"))


def understated_cases(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Cases not marked serious of which a row names a seriousness criterion or a fatal outcome.

    ``criteria`` lists the flags that are 'yes' on any row of the case, then 'fatal'; ``first_seen``
    is the first row that gives one. Rows are reduced to one per case in each task.
    """
    keys = [spec.report_col, spec.id_col]
    given = {c: F.col(c) == "yes" for c in spec.flag_columns} | {"fatal": F.array_contains("outcomes", "fatal")}
    seen = N.with_aligned_outcomes(listing).where(F.col(spec.id_col).isNotNull()).groupBy(*keys).agg(
        *[F.min(F.when(when, F.col(spec.order_col))).alias(f"at_{name}") for name, when in given.items()])
    criteria = F.array_compact(F.array(*[F.when(F.col(f"at_{name}").isNotNull(), F.lit(name)) for name in given]))
    named = seen.select(*keys, criteria.alias("criteria"), F.least(*[f"at_{name}" for name in given]).alias("first_seen")).where(F.size("criteria") > 0)
    cases = N.case_table(listing, spec).where(F.col("serious_norm").isin("not_serious", "unknown"))
    return cases.join(named, keys).select(*keys, "serious_norm", "expedited_norm", "received_date", "criteria", "first_seen")
