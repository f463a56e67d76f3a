"""Each listing statistic equals an independent SQL statement of it run by DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_same

from vigilframe import jobs
from vigilframe.operators import reference_sql as R

CASES = [
    ("case_table", R.CASE_TABLE, None),
    ("reaction_table", R.REACTION_TABLE, None),
    ("dedup_cases", R.DEDUP_CASES, None),
    ("rows_per_case", R.ROWS_PER_CASE, None),
    ("normalize_flags", R.NORMALIZE_FLAGS, None),
    ("resolve_country", R.RESOLVE_COUNTRY, None),
    ("parse_received_date", R.PARSE_RECEIVED_DATE, None),
    ("age_in_years", R.AGE_IN_YEARS, None),
    ("age_bucket", R.AGE_BUCKET, None),
    ("align_outcomes", R.ALIGN_OUTCOMES, None),
    ("normalization_audit", R.NORMALIZATION_AUDIT, None),
    ("case_totals", R.CASE_TOTALS, None),
    ("serious_share", R.SERIOUS_SHARE, None),
    ("reporting_period", R.REPORTING_PERIOD, None),
    ("cases_by_age", R.CASES_BY_AGE, None),
    ("cases_by_sex", R.CASES_BY_SEX, None),
    ("cases_by_country", R.CASES_BY_COUNTRY, None),
    ("cases_by_reporter", R.CASES_BY_REPORTER, None),
    ("outcome_counts", R.OUTCOME_COUNTS, None),
    ("monthly_trend", R.MONTHLY_TREND, None),
    ("top_reactions", R.TOP_REACTIONS, None),
    ("top_serious_reactions", R.TOP_SERIOUS_REACTIONS, None),
    ("case_reactions", R.CASE_REACTIONS, None),
    ("case_listing", R.CASE_LISTING, None),
    ("ranked_breakdowns", R.RANKED_BREAKDOWNS, None),
    ("reaction_outcome_matrix", R.REACTION_OUTCOME_MATRIX, None),
    ("display_values", R.DISPLAY_VALUES, None),
    ("evidence_table", R.EVIDENCE_TABLE_WITHOUT_PROVENANCE,
     ["report_id", "evidence_id", "value", "kind"]),
    ("evidence_packets", R.EVIDENCE_PACKETS, None),
    ("missing_evidence", R.MISSING_EVIDENCE, None),
    ("check_null_keys", R.CHECK_NULL_KEYS, None),
    ("check_domains", R.CHECK_DOMAINS, None),
    ("check_date_shape", R.CHECK_DATE_SHAPE, None),
    ("check_token_alignment", R.CHECK_TOKEN_ALIGNMENT, None),
    ("check_missing_values", R.CHECK_MISSING_VALUES, None),
    ("validate_listing", R.VALIDATE_LISTING, None),
    ("interval_tabulation", R.INTERVAL_TABULATION, None),
    ("understated_cases", R.UNDERSTATED_CASES, None),
]


@pytest.mark.parametrize("name,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, small, name, sql, columns):
    assert_same(getattr(jobs, name)(spark, small), small, sql, columns)


@pytest.mark.parametrize("name,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_dirty_copy(spark, odd, name, sql, columns):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql, columns)
