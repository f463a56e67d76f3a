"""Independent SQL statements of the listing statistics, for DuckDB over the same tables.

Each constant is a complete query over views named like the input tables
(``line_listing``, ``report_specs`` ...). They restate what each operator computes in
plain SQL with window functions, so tests can compare the Spark plans with a second
engine. They are test oracles, not an execution path.
"""

from __future__ import annotations

# Unicode white space as Java's (?U)\s sees it, in RE2 syntax.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _age_years(age: str, unit: str) -> str:
    a = _strip(age)
    u = f"lower({_strip(unit)})"
    num = f"(CASE WHEN regexp_full_match({a}, '{_DECIMAL}') THEN TRY_CAST({a} AS DOUBLE) END)"
    factor = (f"(CASE {u} WHEN 'year' THEN 1.0::DOUBLE WHEN 'month' THEN 1.0::DOUBLE/12.0 "
              f"WHEN 'week' THEN 1.0::DOUBLE/52.1775 WHEN 'day' THEN 1.0::DOUBLE/365.25 END)")
    return f"(CASE WHEN isfinite({num}) THEN {num} * {factor} END)"


def _bucket(y: str) -> str:
    return (f"(CASE WHEN {y} IS NULL THEN 'unknown' WHEN {y} < 18 THEN '0-17' "
            f"WHEN {y} < 65 THEN '18-64' WHEN {y} < 75 THEN '65-74' "
            f"WHEN {y} < 85 THEN '75-84' ELSE '85+' END)")


def _serious(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN {s} = 'serious' THEN 'serious' WHEN {s} = 'not serious' "
            f"THEN 'not_serious' ELSE 'unknown' END)")


def _expedited(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN {s} IN ('yes', 'no') THEN {s} ELSE 'unknown' END)"


def _date(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') AND substr({s}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END)")


def _tokens(x: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), "
            f"lambda t: {_strip('t')}), lambda t: t <> '')")


# Row-level derived columns of every raw listing row.
_ROWS = f"""rows AS (
  SELECT l.*,
    {_serious('serious')} AS serious_norm,
    {_expedited('fulfillexpeditecriteria')} AS expedited_norm,
    coalesce(occurcountry, primarysource_reportercountry) AS country,
    coalesce(occurcountry, 'fallback') AS country_source,
    {_date('receivedate')} AS received_date,
    {_age_years('patient_patientonsetage', 'patient_patientonsetageunit')} AS age_years,
    {_tokens('patient_reaction_reactionmeddrapt')} AS terms,
    {_tokens('patient_reaction_reactionoutcome')} AS outs
  FROM line_listing l
)"""

# First row of each case with its derived fields and raw-row count.
_CASES = f"""{_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_id, safetyreportid ORDER BY row_no) AS rn,
         count(*) OVER (PARTITION BY report_id, safetyreportid) AS n_rows
  FROM rows WHERE safetyreportid IS NOT NULL
),
cases AS (
  SELECT report_id, safetyreportid, row_no AS first_row_no, serious_norm, expedited_norm,
    coalesce(lower(patient_patientsex), 'unknown') AS sex, age_years,
    {_bucket('age_years')} AS age_bucket, country, country_source, received_date,
    coalesce(primarysource_qualification, 'unknown') AS qualification, n_rows
  FROM ranked WHERE rn = 1
)"""

# One row per packed term of every raw row.
_REACTIONS = f"""{_CASES},
reactions AS (
  SELECT report_id, row_no, CAST(i - 1 AS INTEGER) AS pos, safetyreportid,
    terms[i] AS term, coalesce(outs[i], 'unknown') AS outcome, serious_norm, expedited_norm,
    coalesce(country, 'unknown') AS country, received_date
  FROM (SELECT *, unnest(generate_series(1, len(terms))) AS i FROM rows WHERE len(terms) > 0)
)"""

_REPORTS = "report_ids AS (SELECT DISTINCT report_id FROM line_listing)"

CASE_TABLE = f"""WITH {_CASES}
SELECT * FROM cases"""

REACTION_TABLE = f"""WITH {_REACTIONS}
SELECT * FROM reactions"""

CASE_TOTALS = f"""WITH {_CASES}, {_REPORTS}
SELECT r.report_id,
  CAST(count(c.safetyreportid) AS BIGINT) AS total_cases,
  CAST(count_if(c.serious_norm = 'serious') AS BIGINT) AS serious_cases,
  CAST(count_if(c.serious_norm = 'not_serious') AS BIGINT) AS not_serious_cases,
  CAST(count_if(c.expedited_norm = 'yes') AS BIGINT) AS expedited_cases
FROM report_ids r LEFT JOIN cases c USING (report_id)
GROUP BY r.report_id"""

SERIOUS_SHARE = f"""WITH totals AS ({CASE_TOTALS})
SELECT report_id,
  CASE WHEN total_cases = 0 THEN 0.0 ELSE 100.0 * serious_cases / total_cases END AS serious_pct,
  printf('%.1f', CASE WHEN total_cases = 0 THEN 0.0
                 ELSE 100.0 * serious_cases / total_cases END) || '%' AS serious_pct_text
FROM totals"""

REPORTING_PERIOD = f"""WITH {_CASES}, {_REPORTS}
SELECT r.report_id, min(c.received_date) AS period_start, max(c.received_date) AS period_end,
  coalesce(strftime(min(c.received_date), '%Y-%m-%d'), 'unknown') AS period_start_text,
  coalesce(strftime(max(c.received_date), '%Y-%m-%d'), 'unknown') AS period_end_text
FROM report_ids r LEFT JOIN cases c USING (report_id)
GROUP BY r.report_id"""


def _case_counts(col: str, out: str) -> str:
    return f"""WITH {_CASES}
SELECT report_id, coalesce({col}, 'unknown') AS {out}, CAST(count(*) AS BIGINT) AS n_cases
FROM cases GROUP BY ALL"""


CASES_BY_AGE = _case_counts("age_bucket", "age_bucket")
CASES_BY_SEX = _case_counts("sex", "sex")
CASES_BY_COUNTRY = _case_counts("country", "country")
CASES_BY_REPORTER = _case_counts("qualification", "qualification")

OUTCOME_COUNTS = f"""WITH {_REACTIONS}
SELECT report_id, outcome, CAST(count(*) AS BIGINT) AS n_reactions FROM reactions GROUP BY ALL"""

MONTHLY_TREND = f"""WITH {_CASES},
months AS (
  SELECT report_id, strftime(received_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_cases
  FROM cases WHERE received_date IS NOT NULL GROUP BY ALL
)
SELECT report_id, month, n_cases,
  CAST(n_cases - coalesce(lag(n_cases) OVER (PARTITION BY report_id ORDER BY month), 0)
       AS BIGINT) AS delta
FROM months"""


def _top(where: str) -> str:
    return f"""WITH {_REACTIONS},
counts AS (
  SELECT report_id, term, CAST(count(*) AS BIGINT) AS n_reactions FROM reactions {where}
  GROUP BY ALL
),
term_ranks AS (
  SELECT report_id, CAST(row_number() OVER (PARTITION BY report_id
                        ORDER BY n_reactions DESC, term) AS INTEGER) AS rank, term, n_reactions
  FROM counts
)
SELECT * FROM term_ranks WHERE rank <= 10"""


TOP_REACTIONS = _top("")
TOP_SERIOUS_REACTIONS = _top("WHERE serious_norm = 'serious'")

CASE_REACTIONS = f"""WITH {_REACTIONS},
seen AS (
  SELECT report_id, safetyreportid, term, min([row_no, pos]) AS k
  FROM reactions WHERE safetyreportid IS NOT NULL GROUP BY ALL
),
lists AS (
  SELECT report_id, safetyreportid, string_agg(term, '; ' ORDER BY k) AS reactions,
         CAST(count(*) AS BIGINT) AS n_terms
  FROM seen GROUP BY ALL
)
SELECT c.report_id, c.safetyreportid, coalesce(l.reactions, '') AS reactions,
       coalesce(l.n_terms, 0)::BIGINT AS n_terms
FROM cases c LEFT JOIN lists l USING (report_id, safetyreportid)"""

CASE_LISTING = f"""WITH case_reactions AS ({CASE_REACTIONS}), {_CASES}
SELECT c.report_id,
  CAST(row_number() OVER (PARTITION BY c.report_id ORDER BY c.first_row_no) AS BIGINT) AS ord,
  c.safetyreportid, coalesce(strftime(c.received_date, '%Y-%m-%d'), 'unknown') AS received,
  c.serious_norm AS seriousness, c.expedited_norm AS expedited, c.sex, c.age_bucket,
  coalesce(c.country, 'unknown') AS country, coalesce(cr.reactions, '') AS reactions
FROM cases c LEFT JOIN case_reactions cr USING (report_id, safetyreportid)"""

DEDUP_CASES = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id, safetyreportid ORDER BY row_no) AS rn
  FROM line_listing WHERE safetyreportid IS NOT NULL
) WHERE rn = 1"""

ROWS_PER_CASE = """SELECT report_id, safetyreportid, CAST(count(*) AS BIGINT) AS n_rows,
  min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM line_listing WHERE safetyreportid IS NOT NULL GROUP BY ALL"""

NORMALIZE_FLAGS = f"""WITH {_ROWS}
SELECT row_no, report_id, serious_norm, expedited_norm FROM rows"""

RESOLVE_COUNTRY = """SELECT row_no, report_id,
  coalesce(occurcountry, primarysource_reportercountry) AS country,
  coalesce(occurcountry, 'fallback') AS country_source, occurcountry IS NULL AS fallback
FROM line_listing"""

PARSE_RECEIVED_DATE = f"""WITH {_ROWS}
SELECT row_no, report_id, received_date FROM rows"""

AGE_IN_YEARS = f"""WITH {_ROWS}
SELECT row_no, report_id, age_years FROM rows"""

AGE_BUCKET = f"""WITH {_ROWS}
SELECT row_no, report_id, {_bucket('age_years')} AS age_bucket FROM rows"""

ALIGN_OUTCOMES = f"""WITH {_ROWS}
SELECT row_no, report_id, terms,
  list_transform(generate_series(1, len(terms)), lambda i: coalesce(outs[i], 'unknown')) AS outcomes,
  CAST(greatest(len(terms) - len(outs), 0) AS INTEGER) AS padded,
  CAST(greatest(len(outs) - len(terms), 0) AS INTEGER) AS dropped,
  len(terms) = len(outs) AS aligned
FROM rows"""

NORMALIZATION_AUDIT = f"""WITH {_CASES},
row_counts AS (
  SELECT report_id, CAST(count(*) AS BIGINT) AS raw_rows,
    CAST(sum(len(terms)) AS BIGINT) AS reaction_tokens,
    CAST(count_if(len(terms) <> len(outs)) AS BIGINT) AS misaligned_rows,
    CAST(sum(greatest(len(terms) - len(outs), 0)) AS BIGINT) AS padded_outcomes,
    CAST(sum(greatest(len(outs) - len(terms), 0)) AS BIGINT) AS dropped_outcomes,
    CAST(count_if(occurcountry IS NULL) AS BIGINT) AS null_occurcountry_rows
  FROM rows GROUP BY report_id
),
case_counts AS (
  SELECT report_id, CAST(count(*) AS BIGINT) AS unique_cases,
    CAST(count_if(country_source = 'fallback') AS BIGINT) AS country_fallback_cases,
    CAST(count_if(age_bucket = 'unknown') AS BIGINT) AS unknown_age_cases,
    CAST(count_if(country IS NULL) AS BIGINT) AS unknown_country_cases
  FROM cases GROUP BY report_id
)
SELECT r.report_id, raw_rows, coalesce(unique_cases, 0)::BIGINT AS unique_cases,
  reaction_tokens, misaligned_rows, padded_outcomes, dropped_outcomes,
  coalesce(country_fallback_cases, 0)::BIGINT AS country_fallback_cases,
  coalesce(unknown_age_cases, 0)::BIGINT AS unknown_age_cases,
  coalesce(unknown_country_cases, 0)::BIGINT AS unknown_country_cases, null_occurcountry_rows
FROM row_counts r LEFT JOIN case_counts USING (report_id)"""


def _fmt_int(x: str) -> str:
    return f"format('{{:,}}', {x})"


DISPLAY_VALUES = f"""WITH g AS (
  SELECT report_id, coalesce(serious, 'unknown') AS label, count(*) AS n
  FROM line_listing GROUP BY ALL
)
SELECT report_id, {_fmt_int('sum(n)::BIGINT')} AS rows_text,
  printf('%.1f', 100.0 * sum(CASE WHEN label = 'serious' THEN n ELSE 0 END)::DOUBLE
                 / sum(n)::DOUBLE) || '%' AS pct_text,
  string_agg(label || ': ' || {_fmt_int('n')}, ', ' ORDER BY label) AS groups_text
FROM g GROUP BY report_id"""

RANKED_BREAKDOWNS = f"""WITH {_REACTIONS},
t AS (
  SELECT report_id, 'age_group' AS dimension, age_bucket AS label, count(*) AS n FROM cases GROUP BY ALL
  UNION ALL SELECT report_id, 'sex', sex, count(*) FROM cases GROUP BY ALL
  UNION ALL SELECT report_id, 'country', coalesce(country, 'unknown'), count(*) FROM cases GROUP BY ALL
  UNION ALL SELECT report_id, 'reporter_qualification', qualification, count(*) FROM cases GROUP BY ALL
  UNION ALL SELECT report_id, 'outcome', outcome, count(*) FROM reactions GROUP BY ALL
)
SELECT report_id, dimension,
  CAST(row_number() OVER (PARTITION BY report_id, dimension ORDER BY n DESC, label) AS INTEGER)
    AS rank, label, CAST(n AS BIGINT) AS n
FROM t"""

# Evidence values: display strings of every statistic, one row per report and evidence id.
_EVIDENCE_VALUES = f"""{_REACTIONS}, {_REPORTS},
totals AS (
  SELECT r.report_id, count(c.safetyreportid) AS total_cases,
    count_if(c.serious_norm = 'serious') AS serious_cases,
    count_if(c.serious_norm = 'not_serious') AS not_serious_cases,
    count_if(c.expedited_norm = 'yes') AS expedited_cases,
    min(c.received_date) AS ps, max(c.received_date) AS pe
  FROM report_ids r LEFT JOIN cases c USING (report_id) GROUP BY r.report_id
),
dims AS (
  SELECT report_id, 'case.age_groups' AS evidence_id, age_bucket AS label, count(*) AS n FROM cases GROUP BY ALL
  UNION ALL SELECT report_id, 'case.sex', sex, count(*) FROM cases GROUP BY ALL
  UNION ALL SELECT report_id, 'case.country', coalesce(country, 'unknown'), count(*) FROM cases GROUP BY ALL
  UNION ALL SELECT report_id, 'case.reporter_qualification', qualification, count(*) FROM cases GROUP BY ALL
  UNION ALL SELECT report_id, 'react.outcome_counts', outcome, count(*) FROM reactions GROUP BY ALL
),
dim_text AS (
  SELECT report_id, evidence_id,
    string_agg(label || ': ' || {_fmt_int('n')}, ', ' ORDER BY label) AS value
  FROM dims GROUP BY ALL
),
term_counts AS (
  SELECT report_id, 'react.top_reactions' AS evidence_id, term, count(*) AS n FROM reactions GROUP BY ALL
  UNION ALL
  SELECT report_id, 'react.top_serious_reactions', term, count(*) FROM reactions
  WHERE serious_norm = 'serious' GROUP BY ALL
),
term_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_id, evidence_id ORDER BY n DESC, term) AS rk
  FROM term_counts
),
top_text AS (
  SELECT report_id, evidence_id,
    string_agg(term || ' (' || {_fmt_int('n')} || ')', ', ' ORDER BY rk) AS value
  FROM term_ranked WHERE rk <= 10 GROUP BY ALL
),
months AS (
  SELECT report_id, strftime(received_date, '%Y-%m') AS month, count(*) AS n
  FROM cases WHERE received_date IS NOT NULL GROUP BY ALL
),
month_deltas AS (
  SELECT *, n - coalesce(lag(n) OVER (PARTITION BY report_id ORDER BY month), 0) AS d FROM months
),
month_text AS (
  SELECT report_id, 'trend.monthly_cases' AS evidence_id,
    string_agg(month || ': ' || {_fmt_int('n')} || ' (' || CASE WHEN d >= 0 THEN '+' ELSE '-' END
               || CAST(abs(d) AS VARCHAR) || ')', ', ' ORDER BY month) AS value
  FROM month_deltas GROUP BY ALL
),
ids AS (
  SELECT * FROM (VALUES
    ('case.total_cases', 'count'), ('case.serious_cases', 'count'),
    ('case.not_serious_cases', 'count'), ('case.expedited_cases', 'count'),
    ('case.serious_pct', 'percent'), ('case.period_start', 'date_range'),
    ('case.period_end', 'date_range'), ('case.age_groups', 'list'), ('case.sex', 'list'),
    ('case.country', 'list'), ('case.reporter_qualification', 'list'),
    ('react.outcome_counts', 'list'), ('react.top_reactions', 'list'),
    ('react.top_serious_reactions', 'list'), ('trend.monthly_cases', 'list')
  ) v(evidence_id, kind)
),
scalar AS (
  SELECT report_id, 'case.total_cases' AS evidence_id, {_fmt_int('total_cases')} AS value FROM totals
  UNION ALL SELECT report_id, 'case.serious_cases', {_fmt_int('serious_cases')} FROM totals
  UNION ALL SELECT report_id, 'case.not_serious_cases', {_fmt_int('not_serious_cases')} FROM totals
  UNION ALL SELECT report_id, 'case.expedited_cases', {_fmt_int('expedited_cases')} FROM totals
  UNION ALL SELECT report_id, 'case.serious_pct',
    printf('%.1f', CASE WHEN total_cases = 0 THEN 0.0
                   ELSE 100.0 * serious_cases::DOUBLE / total_cases::DOUBLE END) || '%' FROM totals
  UNION ALL SELECT report_id, 'case.period_start', coalesce(strftime(ps, '%Y-%m-%d'), 'unknown') FROM totals
  UNION ALL SELECT report_id, 'case.period_end', coalesce(strftime(pe, '%Y-%m-%d'), 'unknown') FROM totals
),
all_values AS (
  SELECT * FROM scalar UNION ALL SELECT * FROM dim_text UNION ALL SELECT * FROM top_text
  UNION ALL SELECT * FROM month_text
),
evidence AS (
  SELECT r.report_id, i.evidence_id,
    coalesce(v.value, CASE WHEN i.evidence_id = 'trend.monthly_cases' THEN 'no dated cases'
                      ELSE '' END) AS value,
    i.kind
  FROM report_ids r CROSS JOIN ids i
  LEFT JOIN all_values v ON v.report_id = r.report_id AND v.evidence_id = i.evidence_id
)"""

EVIDENCE_TABLE_WITHOUT_PROVENANCE = f"""WITH {_EVIDENCE_VALUES}
SELECT report_id, evidence_id, value, kind FROM evidence"""

_SECTION_EVIDENCE = """section_evidence AS (
  SELECT * FROM (VALUES
    ('narrative_summary', 1, 'case.period_start'), ('narrative_summary', 2, 'case.period_end'),
    ('narrative_summary', 3, 'case.total_cases'), ('narrative_summary', 4, 'case.serious_cases'),
    ('narrative_summary', 5, 'case.serious_pct'), ('narrative_summary', 6, 'case.not_serious_cases'),
    ('narrative_summary', 7, 'case.expedited_cases'), ('narrative_summary', 8, 'react.top_reactions'),
    ('summary_analysis', 1, 'case.age_groups'), ('summary_analysis', 2, 'case.sex'),
    ('summary_analysis', 3, 'case.country'), ('summary_analysis', 4, 'case.reporter_qualification'),
    ('summary_analysis', 5, 'case.total_cases'),
    ('reaction_analysis', 1, 'react.top_reactions'),
    ('reaction_analysis', 2, 'react.top_serious_reactions'),
    ('reaction_analysis', 3, 'react.outcome_counts'),
    ('serious_alerts', 1, 'case.serious_cases'), ('serious_alerts', 2, 'case.expedited_cases'),
    ('serious_alerts', 3, 'react.top_serious_reactions'), ('serious_alerts', 4, 'case.period_start'),
    ('serious_alerts', 5, 'case.period_end'),
    ('trends', 1, 'trend.monthly_cases'), ('trends', 2, 'case.period_start'),
    ('trends', 3, 'case.period_end'),
    ('history_of_actions', 0, NULL)
  ) v(section, ord, evidence_id)
)"""

EVIDENCE_PACKETS = f"""WITH {_EVIDENCE_VALUES}, {_SECTION_EVIDENCE}
SELECT r.report_id, s.section, CAST(s.ord AS INTEGER) AS ord, s.evidence_id, e.value, e.kind,
  coalesce(sp.limitations, []::VARCHAR[]) AS limitations
FROM report_ids r CROSS JOIN section_evidence s
LEFT JOIN evidence e ON e.report_id = r.report_id AND e.evidence_id = s.evidence_id
LEFT JOIN report_specs sp ON sp.report_id = r.report_id"""

MISSING_EVIDENCE = f"""WITH {_EVIDENCE_VALUES}, {_SECTION_EVIDENCE}
SELECT sp.report_id, s.section, s.evidence_id
FROM report_specs sp CROSS JOIN section_evidence s
WHERE s.evidence_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM evidence e WHERE e.report_id = sp.report_id AND e.evidence_id = s.evidence_id)"""

_DOMAIN_CHECKS = [
    ("serious", ("serious", "not serious")),
    ("fulfillexpeditecriteria", ("yes", "no")),
    ("patient_patientsex", ("female", "male")),
    ("primarysource_qualification", ("physician", "pharmacist", "other health professional",
                                     "consumer or non-health professional")),
] + [(f, ("yes", "no")) for f in (
    "seriousnessdeath", "seriousnesslifethreatening", "seriousnesshospitalization",
    "seriousnessdisabling", "seriousnesscongenitalanomali", "seriousnessother")]

CHECK_DOMAINS = "\nUNION ALL\n".join(
    f"SELECT report_id, 'error' AS severity, 'domain' AS \"check\", '{c}' AS \"column\", "
    f"{c} AS value, CAST(count(*) AS BIGINT) AS n FROM line_listing "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) "
    f"GROUP BY report_id, {c}"
    for c, vals in _DOMAIN_CHECKS
)

CHECK_NULL_KEYS = """SELECT report_id, 'error' AS severity, 'null_keys' AS "check",
  'safetyreportid' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
FROM line_listing WHERE safetyreportid IS NULL GROUP BY report_id"""

CHECK_DATE_SHAPE = f"""SELECT report_id, 'error' AS severity, 'date_shape' AS "check",
  'receivedate' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
FROM line_listing
WHERE receivedate IS NOT NULL AND NOT regexp_full_match({_strip('receivedate')}, '[0-9]{{8}}')
GROUP BY report_id"""

CHECK_TOKEN_ALIGNMENT = """SELECT report_id, 'warning' AS severity, 'token_alignment' AS "check",
  'patient_reaction_reactionmeddrapt' AS "column", CAST(NULL AS VARCHAR) AS value,
  CAST(count(*) AS BIGINT) AS n
FROM line_listing
WHERE len(string_split(coalesce(patient_reaction_reactionmeddrapt, ''), ','))
   <> len(string_split(coalesce(patient_reaction_reactionoutcome, ''), ','))
GROUP BY report_id"""

CHECK_MISSING_VALUES = """SELECT report_id, 'warning' AS severity, 'missing_value' AS "check",
  'occurcountry' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
FROM line_listing WHERE occurcountry IS NULL GROUP BY report_id
UNION ALL
SELECT report_id, 'warning', 'missing_value', 'patient_patientonsetage', CAST(NULL AS VARCHAR),
  CAST(count(*) AS BIGINT)
FROM line_listing WHERE patient_patientonsetage IS NULL GROUP BY report_id"""

VALIDATE_LISTING = f"""WITH findings AS (
  {CHECK_NULL_KEYS}
  UNION ALL {CHECK_DOMAINS}
  UNION ALL {CHECK_DATE_SHAPE}
  UNION ALL {CHECK_TOKEN_ALIGNMENT}
  UNION ALL {CHECK_MISSING_VALUES}
),
verdict AS (
  SELECT r.report_id, 'info' AS severity, 'verdict' AS "check", CAST(NULL AS VARCHAR) AS "column",
    CASE WHEN count(f.report_id) = 0 THEN 'valid' ELSE 'invalid' END AS value,
    CAST(count(f.report_id) AS BIGINT) AS n
  FROM (SELECT DISTINCT report_id FROM line_listing) r
  LEFT JOIN findings f ON f.report_id = r.report_id AND f.severity = 'error'
  GROUP BY r.report_id
)
SELECT * FROM findings UNION ALL SELECT * FROM verdict"""

# Analyze: the evidence rows of reports without a validation error.
ANALYZE_LISTING_WITHOUT_PROVENANCE = f"""WITH v AS ({VALIDATE_LISTING}), {_EVIDENCE_VALUES}
SELECT e.report_id, e.evidence_id, e.value, e.kind FROM evidence e
JOIN v ON v.report_id = e.report_id AND v."check" = 'verdict' AND v.value = 'valid'"""

REACTION_OUTCOME_MATRIX = f"""WITH top AS ({TOP_REACTIONS}), {_REACTIONS}
SELECT r.report_id, t.rank, r.term, r.outcome, CAST(count(*) AS BIGINT) AS n_reactions
FROM reactions r JOIN top t ON t.report_id = r.report_id AND t.term = r.term
GROUP BY ALL"""

INTERVAL_TABULATION = f"""WITH {_REACTIONS},
dated AS (
  SELECT report_id, term, serious_norm, year(received_date) || '-Q' || quarter(received_date) AS quarter
  FROM reactions WHERE received_date IS NOT NULL),
listed AS (SELECT DISTINCT q.report_id, q.quarter, t.term
  FROM (SELECT DISTINCT report_id, quarter FROM dated) q
  JOIN dated t ON t.report_id = q.report_id AND t.quarter <= q.quarter)
SELECT l.report_id, l.quarter, l.term,
  count_if(d.quarter = l.quarter)::BIGINT AS n_reactions,
  count_if(d.quarter = l.quarter AND d.serious_norm = 'serious')::BIGINT AS n_serious,
  count(*)::BIGINT AS cum_reactions,
  count_if(d.serious_norm = 'serious')::BIGINT AS cum_serious
FROM listed l JOIN dated d ON d.report_id = l.report_id AND d.term = l.term AND d.quarter <= l.quarter
GROUP BY ALL"""

_CRITERIA = ("seriousnessdeath", "seriousnesslifethreatening", "seriousnesshospitalization", "seriousnessdisabling", "seriousnesscongenitalanomali", "seriousnessother")

UNDERSTATED_CASES = f"""WITH cases AS ({CASE_TABLE}), reactions AS ({REACTION_TABLE}),
given AS (
  {" UNION ALL ".join(f"SELECT report_id, safetyreportid, row_no, {i} AS place, '{c}' AS name FROM line_listing WHERE {c} = 'yes'" for i, c in enumerate(_CRITERIA))}
  UNION ALL SELECT report_id, safetyreportid, row_no, 9, 'fatal' FROM reactions WHERE outcome = 'fatal'),
named AS (
  SELECT report_id, safetyreportid, list_transform(list_sort(list(DISTINCT {{'p': place, 'n': name}})), lambda x: x.n) AS criteria, min(row_no) AS first_seen
  FROM given GROUP BY ALL)
SELECT c.report_id, c.safetyreportid, c.serious_norm, c.expedited_norm, c.received_date, n.criteria, n.first_seen
FROM cases c JOIN named n USING (report_id, safetyreportid) WHERE c.serious_norm IN ('not_serious', 'unknown')"""
