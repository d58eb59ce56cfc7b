"""DuckDB reference queries for the final output of the ingest streams, independent of arrival order."""

from sporeprint.plans.curation_sql import CURATION_STEPS

STREAM_JOIN_MEDIA = f"""
WITH {CURATION_STEPS}
SELECT s.line_no, m.line_no AS media_line_no, gbif_id, species, split, identifier, md5(identifier) AS unique_id
FROM sightings s JOIN media m USING (gbif_id)
"""

STREAM_SPECIES_COUNTS = f"""
WITH {CURATION_STEPS}
SELECT species, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       min(line_no) FILTER (split = 'train') AS first_train_line_no
FROM sightings GROUP BY species
"""

STREAM_CRAWL_PROGRESS = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_requests, count(*) FILTER (status < 400) AS n_ok,
       count(*) FILTER (status >= 400) AS n_http_error, count(*) FILTER (status IS NULL) AS n_no_answer,
       CAST(coalesce(sum(octet_length(body)) FILTER (status < 400), 0) AS BIGINT) AS ok_bytes
FROM photo_responses GROUP BY hour_start
"""
