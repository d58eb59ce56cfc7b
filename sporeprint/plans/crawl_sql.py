"""DuckDB reference queries for the crawl jobs, excluding image decoding and random sampling, which SQL cannot match."""

from sporeprint.plans.curation_sql import CURATION_STEPS
from sporeprint.plans.datasets_sql import FILES_AND_FOLDERS

CANDIDATE_STATES = f"""
WITH {CURATION_STEPS}, {FILES_AND_FOLDERS},
candidates AS (SELECT DISTINCT species, unique_id, identifier FROM curated WHERE split = 'train'),
train AS (SELECT label AS species, n_files FROM folders WHERE dataset = 'photos_current' AND split = 'train')
SELECT species, unique_id, identifier,
       CASE WHEN bool_or(f.dataset IN ('photos_spring', 'photos_summer', 'photos_autumn')) THEN 'excluded'
            WHEN bool_or(f.dataset = 'photos_current') THEN 'existing' ELSE 'eligible' END AS state,
       CAST(greatest(200 - coalesce(min(n_files), 0), 0) AS INTEGER) AS class_room,
       'photos_current/train/' || species || '/' || unique_id || '.jpg' AS save_path
FROM candidates LEFT JOIN train USING (species)
LEFT JOIN files f ON f.label = species AND f.file_name = unique_id || '.jpg'
GROUP BY species, unique_id, identifier
"""

FETCH_OUTCOMES_BY_HOST = """
WITH responses AS (
    SELECT url, status, coalesce(status >= 400, true) AS fails,
           translate(regexp_extract(url, '://([^/:?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS host,
           response_id = max(response_id) OVER (PARTITION BY url) AS is_latest,
           bool_or(coalesce(status >= 400, true)) OVER (PARTITION BY url) AS ever_failed
    FROM photo_responses
)
SELECT host, count(*) AS n_requests, count(*) FILTER (fails) AS n_failed, count(*) FILTER (status = 429) AS n_throttled,
       count(DISTINCT url) AS n_urls, count(*) FILTER (is_latest AND fails) AS n_dead_urls,
       count(*) FILTER (is_latest AND ever_failed AND NOT fails) AS n_recovered_urls
FROM responses GROUP BY host
"""
