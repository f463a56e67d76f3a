"""How report figures developed from one period to the next.

Each period is described by what it changed: labels that its reactions and new cases added, and
those taken back out where a case got an earlier first row. Adding these changes up gives the
counts at the end of every period, so each raw row is read once, however many periods there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import evidence as E
from vigilframe.operators import metrics as M
from vigilframe.operators import normalize as N

#: Columns of the case table that its labels are made of.
LABELLED = (*[column for _, column in M.CASE_DIMENSIONS], "serious_norm", "expedited_norm", "received_date")


def _case_changes(periodic: DataFrame, spec: ReportSpec) -> DataFrame:
    """Change of every label count of cases (report, period, ``d``, ``l``, ``n``) in each period."""
    rid, case = spec.report_col, spec.id_col
    # A case is reduced to its first row of each period before its periods meet.
    firsts = N.case_table(periodic, spec).select(f"{rid}.*", case, F.struct("first_row_no", *LABELLED).alias("first"))
    earlier = Window.partitionBy(rid, case).orderBy("period")
    before = F.min("first").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    moved = firsts.withColumn("before", before).where("before IS NULL OR first.first_row_no < before.first_row_no")
    counted = lambda n, row: F.struct(F.lit(n).alias("n"), F.col(row).alias("case"))
    changes = moved.select(rid, "period", F.inline(F.array_compact(F.array(counted(1, "first"), F.when(F.col("before").isNotNull(), counted(-1, "before"))))))
    return changes.select(rid, "period", "n", "case.*").select(rid, "period", "n", F.explode(E.case_labels()).alias("x")).groupBy(
        rid, "period", "x.d", "x.l").agg(F.sum("n").alias("n"))


def evidence_at_ends(listing: DataFrame, ends: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Evidence values (report, ``period``, ``evidence_id``, ``value``) at the end of each of ``ends`` (report, ``period``).

    ``listing`` has the ``period`` in which a row was loaded. A case's first row is that with the
    smallest number among the rows loaded by then.
    """
    rid = spec.report_col
    periodic = listing.withColumn(rid, F.struct(F.col(rid), "period"))
    ends = ends.select(F.col(rid).alias("_report"), F.col("period").alias("_end"))
    moment = F.struct(F.col("_report").alias("report"), F.col("_end").alias("end")).alias(rid)
    by_then = lambda changes: changes.join(ends, (F.col(rid) == F.col("_report")) & (F.col("period") <= F.col("_end"))).groupBy(
        moment, "d", "l").agg(F.sum("n").alias("n")).where("n > 0")
    reactions = E.label_counts(N.reaction_table(periodic, spec), E.reaction_labels(), spec).select(f"{rid}.*", "d", "l", "n")
    values = E.evidence_of_counts(ends.select(moment, F.lit("").alias("fingerprint")), by_then(_case_changes(periodic, spec)), by_then(reactions), spec)
    return values.select(F.col(rid)["report"].alias(rid), F.col(rid)["end"].alias("period"), "evidence_id", "value")


def evidence_history(listing: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per report, evidence id and month (UTC) at whose end the value differs from that a month before.

    The first month with rows gives all figures, with a null ``previous``. Figures at the end of a
    month are those of the rows loaded by then; a case's first row is that with the smallest number
    among them.
    """
    rid = spec.report_col
    month = F.date_format(F.to_utc_timestamp("loaded_at", F.current_timezone()), "yyyy-MM")
    dated = listing.withColumn("period", month)
    row = evidence_at_ends(dated, dated.select(rid, "period").distinct(), spec).select(rid, "evidence_id", F.col("period").alias("month"), "value")
    previous = F.lag("value").over(Window.partitionBy(rid, "evidence_id").orderBy("month"))
    return row.withColumn("previous", previous).where("previous IS NULL OR previous <> value")
