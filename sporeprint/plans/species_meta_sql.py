"""DuckDB reference queries for the species metadata jobs.

Jobs that decode page titles have no reference query because SQL has no lookup table for named HTML entities.
"""

from sporeprint.plans.curation_sql import CURATION_STEPS
from sporeprint.sources.schemas import META_FIELDS, META_ID_COLUMNS

BUILD_SPECIES_META = f"""
WITH {CURATION_STEPS}
SELECT species, gbif_id AS gbif_occ_id,
       CASE WHEN regexp_full_match(species_key, '[0-9]{{1,18}}') THEN CAST(species_key AS BIGINT) END
           AS gbif_species_id,
       CASE WHEN regexp_full_match(taxon_id, '[0-9]{{1,18}}') THEN CAST(taxon_id AS BIGINT) END AS inat_species_id,
       phylum, taxon_class, taxon_order, family, genus
FROM curated WHERE split = 'test'
QUALIFY row_number() OVER (PARTITION BY species ORDER BY line_no) = 1
"""

_RECORD_COLUMNS_SQL = ", ".join(
    f"TRY_CAST(e.value ->> '{field}' AS {'BIGINT' if name in META_ID_COLUMNS else 'VARCHAR'}) AS {name}"
    for name, field in META_FIELDS.items()
)

META_ENTRIES_CTES = f"""
entries AS (
    SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY e.id) - 1 AS INTEGER) AS entry_no,
           CASE WHEN keyed THEN e.key ELSE e.value ->> 'species' END AS species, {_RECORD_COLUMNS_SQL}
    FROM (
        SELECT dataset, CASE WHEN json_valid(content) THEN content ELSE '[]' END AS content,
               regexp_matches(content, '^\\s*[{{]') AS keyed
        FROM meta_files
    ) AS readable, json_each(readable.content) AS e
),
genera AS (
    SELECT dataset, species, genus FROM entries WHERE species IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, species ORDER BY entry_no DESC) = 1
)"""

FLATTEN_SPECIES_META = f"WITH {META_ENTRIES_CTES} SELECT * FROM entries"
