"""The stored history of report figures, renewed only for reports whose rows changed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import history as H
from vigilframe.operators import metrics as M
from vigilframe.plans.analyze import store
from vigilframe.sources import store as versions


def update_history(listing: DataFrame, root: str, scratch: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Brings the history under ``root`` up to date with ``listing`` and returns it.

    Reports are compared by their fingerprints. A version counts once its ``reports`` are written.
    """
    rid = spec.report_col
    now = store(M.reports(listing, spec), f"{scratch}/reports")
    known = versions.latest(listing.sparkSession, f"{root}/reports")
    if known is None:
        version, history = 1, H.evidence_history(listing, spec)
    else:
        version, before = known[0] + 1, known[1]
        same = store(now.join(before, [rid, "raw_rows", "fingerprint"], "left_semi").select(rid), f"{scratch}/same")
        stored = listing.sparkSession.read.parquet(versions.version_path(f"{root}/history", known[0]))
        if same.count() == now.count() == before.count():
            return stored
        history = stored.join(same, rid, "left_semi").unionByName(H.evidence_history(listing.join(same, rid, "left_anti"), spec))
    done = store(history, versions.version_path(f"{root}/history", version))
    versions.commit(now, f"{root}/reports", version)
    return done
