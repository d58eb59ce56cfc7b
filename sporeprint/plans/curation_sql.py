"""DuckDB reference queries for the curation jobs, using the default rules."""

from sporeprint.functions.missing import MISSING_MARKERS
from sporeprint.sources.schemas import CORE_COLUMNS, TAXON_RANKS

MARKERS = "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"
_MISSING = {
    name: f"coalesce(CAST({name} AS VARCHAR) IN {MARKERS}, true)"
    for name in CORE_COLUMNS
}

CURATION_STEPS = f"""
in_phyla AS (SELECT * FROM occurrences WHERE phylum IN ('Basidiomycota', 'Ascomycota')),
sightings AS (
    SELECT *, CASE WHEN obs_year = '2024' THEN 'test' ELSE 'train' END AS split
    FROM in_phyla WHERE NOT ({" OR ".join(_MISSING.values())})
),
chosen AS (
    SELECT species, row_number() OVER (ORDER BY count(*) DESC, min(line_no)) AS place
    FROM sightings WHERE split = 'train' GROUP BY species QUALIFY place <= 1000
),
kept AS (SELECT * FROM sightings WHERE species IN (SELECT species FROM chosen)),
media AS (SELECT * FROM multimedia WHERE gbif_id IS NOT NULL AND identifier NOT IN {MARKERS}),
owners AS (SELECT * FROM media QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY line_no) = 1),
curated AS (
    SELECT k.line_no, o.line_no AS media_line_no, k.split, {", ".join(f"k.{name}" for name in CORE_COLUMNS)},
           o.identifier, md5(o.identifier) AS unique_id
    FROM kept k JOIN owners o ON k.gbif_id = o.gbif_id
)"""

CURATE_DATASET = f"WITH {CURATION_STEPS} SELECT * FROM curated"

_FUNNEL_STEPS = {
    "occurrences": "occurrences",
    "in_phyla": "in_phyla",
    "complete": "sightings",
    "top_species": "kept",
    "media": "multimedia",
    "media_complete": "media",
    "media_distinct": "owners",
    "curated_train": "curated WHERE split = 'train'",
    "curated_test": "curated WHERE split = 'test'",
}

CURATION_FUNNEL = f"WITH {CURATION_STEPS} " + " UNION ALL ".join(
    f"SELECT {step_no} AS step_no, '{step}' AS step, count(*) AS n_rows, count(DISTINCT gbif_id) AS n_sightings"
    f" FROM {source}"
    for step_no, (step, source) in enumerate(_FUNNEL_STEPS.items(), 1)
)

MISSING_VALUE_PROFILE = f"""
WITH {CURATION_STEPS},
counted AS (SELECT *, {" + ".join(f"CAST({predicate} AS INTEGER)" for predicate in _MISSING.values())} AS n_gaps FROM in_phyla)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS n_null,
               count(*) FILTER (CAST({name} AS VARCHAR) IN {MARKERS}) AS n_marker,
               count(*) FILTER ({predicate} AND n_gaps = 1) AS n_sole_cause FROM counted"""
    for name, predicate in _MISSING.items()
)

TAXON_FREQUENCIES = " UNION ALL ".join(f"""SELECT '{rank}' AS taxon_rank,
               CAST(row_number() OVER (ORDER BY count(*) DESC, min(line_no)) AS INTEGER) AS place,
               taxon, count(*) AS n_rows, 100e0 * count(*) / (SELECT count(*) FROM occurrences) AS "percent"
        FROM (SELECT line_no, CASE WHEN {rank} NOT IN {MARKERS} THEN {rank} END AS taxon FROM occurrences)
        GROUP BY taxon""" for rank in TAXON_RANKS)

PHYLUM_CLASS_SHARES = f"""
WITH {CURATION_STEPS}
SELECT taxon_class, count(*) AS n_rows, 100e0 * count(*) / sum(count(*)) OVER () AS "percent",
       CAST(row_number() OVER (ORDER BY count(*) DESC, taxon_class) AS INTEGER) AS place
FROM curated WHERE split = 'train' AND phylum = 'Ascomycota' GROUP BY taxon_class
"""

DEDUP_MEDIA_URLS = f"""
WITH {CURATION_STEPS}
SELECT identifier, min(line_no) AS line_no, arg_min(gbif_id, line_no) AS gbif_id, md5(identifier) AS unique_id,
       count(*) AS n_rows, count(DISTINCT gbif_id) AS n_sightings
FROM media GROUP BY identifier
"""

URLS_ACROSS_SPLITS = f"""
WITH {CURATION_STEPS},
shared AS (
    SELECT identifier, count(DISTINCT gbif_id) FILTER (split = 'train') AS train_sightings,
           count(DISTINCT gbif_id) FILTER (split = 'test') AS test_sightings
    FROM media JOIN sightings USING (gbif_id) GROUP BY identifier
),
splits AS (
    SELECT gbif_id, CASE WHEN count(DISTINCT split) = 2 THEN 'both' ELSE min(split) END AS split
    FROM sightings GROUP BY gbif_id
)
SELECT identifier, train_sightings, test_sightings, gbif_id AS owner_gbif_id, coalesce(split, 'none') AS owner_split
FROM shared JOIN owners USING (identifier) LEFT JOIN splits USING (gbif_id)
WHERE train_sightings > 0 AND test_sightings > 0
"""

SPECIES_COVERAGE = f"""
WITH {CURATION_STEPS},
row_counts AS (
    SELECT species, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
    FROM kept GROUP BY species
),
photo_counts AS (
    SELECT species, count(DISTINCT identifier) FILTER (split = 'train') AS train_photos,
           count(DISTINCT identifier) FILTER (split = 'test') AS test_photos
    FROM chosen LEFT JOIN curated USING (species) GROUP BY species
)
SELECT species, CAST(place AS INTEGER) AS place, train_rows, test_rows, train_photos, test_photos,
       greatest(200 - train_photos, 0) AS shortfall
FROM chosen JOIN row_counts USING (species) JOIN photo_counts USING (species)
"""
