"""Independent SQL statement of the per-report dataset hash, for DuckDB over the same
``listing_files`` table; a test oracle for :func:`vigilframe.sources.files.dataset_fingerprint`.
"""

from __future__ import annotations

_DIGEST = ("CASE WHEN count(*) = 1 THEN min(h) "
           "ELSE sha256(string_agg(h, chr(10) ORDER BY h)) END")

DATASET_FINGERPRINT = f"""WITH h AS (SELECT report_id, sha256(content) AS h FROM listing_files)
SELECT report_id, CAST(count(*) AS BIGINT) AS n_files, {_DIGEST} AS dataset_sha256,
  substr({_DIGEST}, 1, 8) AS short_hash
FROM h GROUP BY report_id"""
