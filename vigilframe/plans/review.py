"""The review command at scale: merge new reviewer actions into the stored state.

The stored table holds the folded ``(seq, event_id, value)`` maxima per report section
(see :mod:`vigilframe.operators.review`), so merging is a per-key ``greatest``: any batch
split, any arrival order and re-applying a batch give the same final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import review as RV
from vigilframe.sources import store


def apply_review_batch(events: DataFrame, state_root: str, version: int | None = None,
                       spec: ReportSpec = DEFAULT_SPEC) -> int:
    """Merges one batch of events into the stored partial state and its rejects table.

    ``version`` names the commit (a streaming batch id + 1); by default the next one.
    A version already committed is left as it is. Returns the version.
    """
    spark = events.sparkSession
    parts_root, rejects_root = f"{state_root}/partials", f"{state_root}/rejects"
    done = store.committed_versions(spark, parts_root)
    version = (done[-1] + 1 if done else 1) if version is None else version
    if version in done:
        return version
    earlier = [v for v in done if v < version]
    batch = RV.review_partials(events, spec)
    merged = batch if not earlier else RV.merge_partials(
        spark.read.parquet(store.version_path(parts_root, earlier[-1])), batch, spec)
    rejects = RV.rejected_events(events, spec).select(
        "event_id", spec.report_col, "section", "seq", "action", "reason")
    told = [store.version_path(rejects_root, v) for v in store.committed_versions(spark, rejects_root) if v < version]
    if told:
        rejects = rejects.join(spark.read.parquet(*told), ["event_id", "reason"], "left_anti")
    store.commit(rejects.dropDuplicates(["event_id", "reason"]), rejects_root, version)
    store.commit(merged, parts_root, version)
    return version


def stored_state(spark, state_root: str, report_specs: DataFrame,
                 spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Review state of every report section from the latest committed partials."""
    found = store.latest(spark, f"{state_root}/partials")
    if found is None:
        empty = spark.createDataFrame(
            [], "report_id string, section string, status_key struct<seq:bigint,event_id:"
                "bigint,value:string>, note_key struct<seq:bigint,event_id:bigint,value:string>,"
                " edit_key struct<seq:bigint,event_id:bigint,value:string>")
        return RV.state_from_partials(empty, report_specs, spec)
    return RV.state_from_partials(found[1], report_specs, spec)


def record_review_actions(events: DataFrame, report_specs: DataFrame, state_root: str,
                          spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Applies ``events`` as one batch and returns the resulting state."""
    apply_review_batch(events, state_root, spec=spec)
    return stored_state(events.sparkSession, state_root, report_specs, spec)


def stored_rejects(spark, state_root: str) -> DataFrame | None:
    """Rejected events of all batches, each written once."""
    root = f"{state_root}/rejects"
    done = store.committed_versions(spark, root)
    return spark.read.parquet(*[store.version_path(root, v) for v in done]) if done else None
