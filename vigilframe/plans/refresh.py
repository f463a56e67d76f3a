"""The routine run over stored reports: renews what later data made outdated and leaves the rest.

What a run changes is kept as one row for each report section: the position in the reviewer log up to
which actions no longer count, and the text written last. It is stored in one step after the texts are
generated, so a run that stops is made up for by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import audit as AU
from vigilframe.operators import currency as CU
from vigilframe.operators import narrate as NR
from vigilframe.operators import quality as Q
from vigilframe.operators import report as RP
from vigilframe.operators import review as RV
from vigilframe.plans import generate as PG
from vigilframe.plans.analyze import store
from vigilframe.plans.narration import narrate_new
from vigilframe.sources import levels, sinks

TEXT_COLUMNS = ("narrative_id", "text", "model", "generated_at")
CHANGES = ("report_id string, section string, reviewed_to long, "
           "written struct<generated_at: timestamp, narrative_id: long, text: string, model: string>")


def _latest_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("report_id", "section").agg(F.max("reviewed_to").alias("reviewed_to"), F.max("written").alias("written"))


def stored_changes(spark, state_root: str) -> tuple[int, DataFrame]:
    """How many runs changed something, and what they changed in each report section."""
    root = f"{state_root}/changes"
    done = levels.last(spark, root, _latest_changes)
    return done, _latest_changes(levels.read(spark, root, done)) if done else spark.createDataFrame([], CHANGES)


def known_texts(narratives: DataFrame, changes: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Stored narratives and the texts that refresh runs wrote."""
    keys = [spec.report_col, "section"]
    return narratives.select(*keys, *TEXT_COLUMNS).unionByName(
        changes.where("written IS NOT NULL").select(*keys, *[F.col("written")[c].alias(c) for c in TEXT_COLUMNS]))


def counting_events(events: DataFrame, changes: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Reviewer actions but for those on a text or figures that a refresh run replaced.

    An action further on in the log was taken on the new text, whatever the clocks say.
    """
    keys = [spec.report_col, "section"]
    after = changes.select(*keys, "reviewed_to", F.col("written.generated_at").alias("_written"))
    return events.join(after, keys, "left").where("reviewed_to IS NULL OR seq > reviewed_to").withColumn(
        "acted_at", F.greatest("acted_at", "_written")).select(*events.columns)


def _planned(rows: DataFrame, prep: PG.Prepared, report_specs: DataFrame, latest: DataFrame, events: DataFrame,
             out_dir: str, spec: ReportSpec) -> DataFrame:
    """Every section of every report with rows, and whether it is added, renewed, reopened or kept."""
    rid = spec.report_col
    state = RV.review_state(events, report_specs, spec)
    texts = store(CU.current_texts(state, latest, events, spec), f"{out_dir}/current_texts")
    versions = store(CU.versions_to_compare(texts, rows, spec), f"{out_dir}/versions")
    redo = CU.outdated_sections(texts, versions, rows, spec, prep.evidence).select(rid, "section", "redo")
    change = (F.when(F.col("redo").isNull(), "added").when(F.col("redo") == "text", "renewed")
              .when(F.col("redo") == "approval", "reopened").otherwise("kept"))
    sections = RV.report_sections(report_specs, spec).join(prep.reports, rid, "left_semi")
    return store(sections.join(redo, [rid, "section"], "left").select(rid, "section_no", "section", change.alias("change")), f"{out_dir}/plan")


def refresh_reports(listing: DataFrame, report_specs: DataFrame, templates: DataFrame, narratives: DataFrame, events: DataFrame,
                    out_dir: str, state_root: str, generated_at: str, spec: ReportSpec = DEFAULT_SPEC,
                    narrate: Callable[[DataFrame], DataFrame] = NR.narrate_sections, model: str = "echo") -> DataFrame:
    """Renews texts whose figures changed, reopens their review, audits the result and writes reports that changed.

    Rows with an error are left out. Returns a row for each report with rows: its sections by what was
    done to them, and the outcome as :func:`vigilframe.plans.generate.generate_reports` gives it. A section
    whose text can't be generated is pending and tried again by the next run. Texts, changes and
    reports last under ``state_root``; ``out_dir`` holds the other tables of this run alone.
    """
    spark, rid = listing.sparkSession, spec.report_col
    keys = [rid, "section"]
    # Many steps read these rows, so their cells are checked once.
    used = [c for c in dict.fromkeys([*spec.load_columns, rid, "loaded_at", *spec.required_columns]) if c in listing.columns]
    rows = store(Q.clean_rows(listing, spec).select(*used), f"{out_dir}/rows")
    prep = PG.prepare(rows, report_specs, out_dir, spec)
    done, changes = stored_changes(spark, state_root)
    latest = store(AU.latest_narratives(known_texts(narratives, changes, spec), spec), f"{out_dir}/earlier_texts")
    plan = _planned(rows, prep, report_specs, latest, counting_events(events, changes, spec), out_dir, spec)

    changed = plan.where("change <> 'kept'")
    if not changed.isEmpty():
        prompts = NR.section_prompts(prep.packets, templates, spec).join(plan.where("change IN ('added', 'renewed')"), keys, "left_semi")
        texts = narrate_new(prompts, narrate, model, out_dir, f"{state_root}/texts", spec=spec).where("error IS NULL")
        # Later than all rows it tells of and than the text that it replaces.
        loaded = rows.groupBy(rid).agg(F.max("loaded_at").alias("_loaded"))
        at = F.greatest(F.lit(generated_at).cast("timestamp"), "_loaded", F.col("generated_at") + F.expr("INTERVAL 1 MICROSECOND"))
        written = F.struct(at.alias("generated_at"), F.xxhash64(*keys, at).alias("narrative_id"), "text", "model")
        log_end = events.agg(F.max("seq")).first()[0]
        batch = changed.join(texts, keys, "left").join(loaded, rid).join(latest.select(*keys, "generated_at"), keys, "left").select(
            *keys, F.lit(log_end).cast("long").alias("reviewed_to"), F.when(F.col("text").isNotNull(), written).alias("written"))
        levels.append(batch, f"{state_root}/changes", done + 1, _latest_changes)
        _, changes = stored_changes(spark, state_root)

    run = PG.assemble(rows, report_specs, templates, known_texts(narratives, changes, spec), counting_events(events, changes, spec),
                      out_dir, generated_at, spec, prepared=prep)
    sinks.write_changed_reports(store(run.lines, f"{out_dir}/lines"), f"{state_root}/reports", ~RP.is_dated(F.col("line")), spec)
    order = lambda change: F.transform(F.array_sort(F.collect_list(F.when(F.col("change") == change, F.struct("section_no", "section")))), lambda s: s["section"])
    lists = plan.groupBy(rid).agg(*[order(c).alias(c) for c in ("added", "renewed", "reopened", "kept")])
    return lists.join(run.outcomes, rid)
