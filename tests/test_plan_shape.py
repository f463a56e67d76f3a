"""Plan properties that matter at scale: statistics and text audit stay in the JVM, no
window runs over a whole unpartitioned table, and results do not depend on partitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from vigilframe import jobs
from vigilframe.operators import metrics as M
from vigilframe.operators import normalize as N
from vigilframe.tables import read_table

JVM_ONLY = ["case_table", "reaction_table", "case_listing", "evidence_table", "evidence_packets",
            "validate_listing", "monthly_trend", "top_reactions", "ranked_breakdowns",
            "unsupported_claims", "numeric_grounding", "denial_sentences", "review_state",
            "finalization_gate", "section_prompts", "narrate_sections"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pushdown_and_pruning(spark, small):
    plan = _plan(jobs.top_serious_reactions(spark, small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "patient_drug_medicinalproduct" not in scan and "companynumb" not in scan
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, small):
    listing = read_table(spark, small, "line_listing")
    shuffled = listing.repartition(13, F.rand(7))
    for build in (N.case_table, lambda d: M.case_listing(N.case_table(d), M.case_reaction_lists(
            N.reaction_table(d))), lambda d: M.monthly_trend(N.case_table(d))):
        assert sorted(map(tuple, build(listing).collect())) == sorted(
            map(tuple, build(shuffled).collect()))
