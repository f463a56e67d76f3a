"""The analyze run: validate, normalize and publish evidence for every report at once.

Intermediate tables are written under ``out_dir`` and read back, which both reuses them
(the case and reaction tables feed many statistics) and cuts the lineage, so a lost
executor recomputes from the stored tables rather than from the raw listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.operators import evidence as E
from vigilframe.operators import metrics as M
from vigilframe.operators import normalize as N
from vigilframe.operators import quality as Q


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def validated(listing: DataFrame, out_dir: str, spec: ReportSpec = DEFAULT_SPEC
              ) -> tuple[DataFrame, DataFrame]:
    """Stores the validation findings; returns them and the rows of valid reports."""
    findings = store(Q.validate_listing(listing, spec), f"{out_dir}/findings")
    kept = listing.join(Q.valid_reports(findings, spec), spec.report_col, "left_semi")
    return findings, kept


def normalize_listing(listing: DataFrame, out_dir: str, spec: ReportSpec = DEFAULT_SPEC
                      ) -> DataFrame:
    """Writes the case table and the reaction table (replacing earlier ones) and returns
    the normalization audit counters per report."""
    cases = store(N.case_table(listing, spec), f"{out_dir}/cases")
    store(N.reaction_table(listing, spec), f"{out_dir}/reactions")
    return N.normalization_audit(listing, spec, cases=cases)


def analyze_listing(listing: DataFrame, out_dir: str, spec: ReportSpec = DEFAULT_SPEC
                    ) -> DataFrame:
    """Evidence rows of every report without a validation error.

    Side tables under ``out_dir``: ``findings``, ``cases``, ``reactions``, ``audit`` and
    ``evidence``. Reports with errors are left out of every later table; warnings do not
    block. Each report's results depend only on its own rows.
    """
    _, kept = validated(listing, out_dir, spec)
    cases = store(N.case_table(kept, spec), f"{out_dir}/cases")
    reactions = store(N.reaction_table(kept, spec), f"{out_dir}/reactions")
    store(N.normalization_audit(kept, spec, cases=cases), f"{out_dir}/audit")
    evidence = E.evidence_table(M.reports(kept, spec), cases, reactions, spec)
    return store(evidence, f"{out_dir}/evidence")
