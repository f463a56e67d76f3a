"""Independent SQL statements of the review-side results, for DuckDB over the same tables.

Test oracles for :mod:`vigilframe.operators.review` and the latest-narrative choice.
"""

from __future__ import annotations

from vigilframe.config import SECTION_NAMES

_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SECTIONS = ", ".join(f"'{s}'" for s in SECTION_NAMES)

_STATE = f"""ev AS (SELECT DISTINCT * FROM review_events),
valid AS (
  SELECT *,
    CASE action WHEN 'approve' THEN 'approved' WHEN 'flag' THEN 'flagged' ELSE 'edited' END AS st,
    CASE WHEN action = 'flag' AND coalesce(note, '') = '' THEN 'flagged during review'
         ELSE coalesce(note, '') END AS nt
  FROM ev
  WHERE action IN ('approve', 'flag', 'edit') AND section IN ({_SECTIONS})
    AND (action <> 'edit' OR (text IS NOT NULL AND text <> ''))
),
folded AS (
  SELECT report_id, section,
    arg_max(st, [seq, event_id]) AS status,
    arg_max(nt, [seq, event_id]) FILTER (WHERE nt <> '') AS note,
    arg_max(text, [seq, event_id]) FILTER (WHERE action = 'edit') AS edited_text,
    max(seq) AS last_seq
  FROM valid GROUP BY report_id, section
),
report_sections AS (
  SELECT s.report_id, x.section, x.section_no
  FROM report_specs s,
       (SELECT unnest([{_SECTIONS}]) AS section,
               unnest(range(1, {len(SECTION_NAMES) + 1})) AS section_no) x
),
state AS (
  SELECT r.report_id, r.section, r.section_no, coalesce(f.status, 'pending') AS status,
    coalesce(f.note, '') AS note, f.edited_text, f.last_seq
  FROM report_sections r LEFT JOIN folded f USING (report_id, section)
)"""

_LATEST = f"""nar AS (SELECT DISTINCT * FROM narratives WHERE section IN ({_SECTIONS})),
versions AS (
  SELECT report_id, section, count(DISTINCT narrative_id) AS n_versions FROM nar GROUP BY ALL
),
ranked_nar AS (
  SELECT *, row_number() OVER (PARTITION BY report_id, section
                               ORDER BY generated_at DESC, narrative_id DESC) AS rn
  FROM nar
),
latest AS (
  SELECT r.report_id, r.section, r.narrative_id, r.text, r.model, r.generated_at,
    coalesce(regexp_replace(r.text, '^{_WS}+|{_WS}+$', '', 'g') <> '', false) AS has_text,
    CAST(v.n_versions AS BIGINT) AS n_versions
  FROM ranked_nar r JOIN versions v USING (report_id, section) WHERE r.rn = 1
)"""

REVIEW_STATE = f"""WITH {_STATE}
SELECT report_id, section, status, note, edited_text, last_seq FROM state"""

LATEST_NARRATIVES = f"""WITH {_LATEST}
SELECT * FROM latest"""

FINALIZATION_GATE = f"""WITH {_STATE}, {_LATEST},
judged AS (
  SELECT s.report_id, s.section, s.section_no, s.status,
    coalesce(l.has_text, false) AND s.status IN ('approved', 'edited') AS ready
  FROM state s LEFT JOIN latest l USING (report_id, section)
)
SELECT report_id, bool_and(ready) AS ready,
  coalesce(list(section ORDER BY section_no) FILTER (WHERE NOT ready), []::VARCHAR[])
    AS blocking_sections,
  CAST(count_if(status = 'pending') AS BIGINT) AS n_pending,
  CAST(count_if(status = 'flagged') AS BIGINT) AS n_flagged
FROM judged GROUP BY report_id"""

RESOLVE_SECTION_TEXT = f"""WITH {_STATE}, {_LATEST},
chosen AS (
  SELECT s.report_id, s.section, s.status, s.edited_text, l.text AS generated, sp.allow_pending,
    CASE WHEN s.status IN ('approved', 'edited') AND s.edited_text IS NOT NULL THEN 'reviewer'
         WHEN s.status IN ('approved', 'edited') THEN 'generated'
         WHEN coalesce(sp.allow_pending, false) THEN 'draft'
         ELSE 'none' END AS source
  FROM state s LEFT JOIN latest l USING (report_id, section)
  LEFT JOIN report_specs sp USING (report_id)
)
SELECT report_id, section, status, source,
  CASE source WHEN 'reviewer' THEN edited_text WHEN 'none' THEN NULL ELSE generated END AS body
FROM chosen"""
