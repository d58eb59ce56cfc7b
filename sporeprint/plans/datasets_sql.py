"""DuckDB SQL reference queries for the dataset jobs that involve no random sampling."""

from sporeprint.plans.species_meta_sql import META_ENTRIES_CTES

FILES_AND_FOLDERS = """
paths AS (
    SELECT file_path, modified_at, content, len(parts) AS depth,
           parts[1] AS dataset, parts[2] AS split, parts[3] AS label, parts[4] AS file_name
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM image_files)
    WHERE len(parts) >= 4 AND parts[1] <> '' AND parts[2] <> '' AND parts[3] <> '' AND parts[3] NOT LIKE '.%'
),
files AS (SELECT * FROM paths WHERE depth = 4 AND file_name <> '' AND file_name NOT LIKE '.%'),
folders AS (
    SELECT dataset, split, label, count(file_path) AS n_files,
           CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS n_bytes
    FROM (SELECT DISTINCT dataset, split, label FROM paths) LEFT JOIN files USING (dataset, split, label)
    GROUP BY dataset, split, label
)"""

_GENUS_NUMBERS = """
genus_numbers AS (
    SELECT dataset, genus, CAST(row_number() OVER (PARTITION BY dataset ORDER BY genus) - 1 AS INTEGER) AS genus_idx
    FROM (SELECT DISTINCT dataset, genus FROM entries WHERE genus IS NOT NULL)
)"""

MERGE_EARLIER_DATASETS = f"""
WITH {FILES_AND_FOLDERS}
SELECT label, file_name, split, file_path AS source_path, md5(content) AS content_md5,
       count(*) OVER (PARTITION BY label, file_name) AS n_copies
FROM files WHERE dataset IN ('photos_current', 'photos_spring', 'photos_summer', 'photos_autumn')
QUALIFY row_number() OVER (PARTITION BY label, file_name ORDER BY modified_at DESC, file_path) = 1
"""

EXPORT_EXAMPLE_IMAGES = f"""
WITH {FILES_AND_FOLDERS}
SELECT dataset, label AS species, file_path AS source_path, label || '.jpg' AS example_name,
       md5(content) AS content_md5, octet_length(content) AS n_bytes
FROM files WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY dataset, label ORDER BY file_name) = 1
"""

EXPORT_IMAGE_FOLDERS = f"WITH {FILES_AND_FOLDERS} SELECT * FROM folders"

INDEX_IMAGE_DATASET = f"""
WITH {FILES_AND_FOLDERS}, {META_ENTRIES_CTES}, {_GENUS_NUMBERS},
species_numbers AS (
    SELECT dataset, label AS species,
           CAST(row_number() OVER (PARTITION BY dataset ORDER BY label) - 1 AS INTEGER) AS species_idx
    FROM folders WHERE split = 'train'
)
SELECT file_path, dataset, split, species, species_idx, genus, genus_idx,
       CASE WHEN species_idx IS NULL THEN 'unknown_species' WHEN genus IS NULL THEN 'no_genus' ELSE 'ok' END AS status
FROM (SELECT file_path, dataset, split, label AS species FROM files)
LEFT JOIN species_numbers USING (dataset, species)
LEFT JOIN genera USING (dataset, species)
LEFT JOIN genus_numbers USING (dataset, genus)
"""

GENUS_LABEL_MAP = f"""
WITH {FILES_AND_FOLDERS}, {META_ENTRIES_CTES}, {_GENUS_NUMBERS}
SELECT dataset, genus, genus_idx, count(DISTINCT species) AS n_species, count(file_path) AS n_train_samples
FROM genus_numbers
LEFT JOIN genera USING (dataset, genus)
LEFT JOIN (SELECT dataset, label AS species, file_path FROM files WHERE split = 'train') USING (dataset, species)
GROUP BY dataset, genus, genus_idx
"""

FOLDER_SPLIT_STATS = f"""
WITH {FILES_AND_FOLDERS}
SELECT dataset, split, label, n_files, count(*) OVER (PARTITION BY dataset, split) AS n_classes FROM folders
"""

DATASET_SIZES = f"""
WITH {FILES_AND_FOLDERS}, {META_ENTRIES_CTES}
SELECT f.dataset, split, count(*) AS n_classes, CAST(sum(n_files) AS BIGINT) AS n_samples,
       CAST(sum(n_bytes) AS BIGINT) AS n_bytes, min(n_files) AS smallest_class, max(n_files) AS largest_class,
       count(DISTINCT genus) AS n_genera, count(*) - count(genus) AS n_without_genus
FROM folders f LEFT JOIN genera g ON g.dataset = f.dataset AND g.species = f.label
GROUP BY f.dataset, split
"""

CLASS_PARITY_CHECK = f"""
WITH {FILES_AND_FOLDERS}, {META_ENTRIES_CTES},
datasets AS (
    SELECT dataset, CASE WHEN bool_or(split = 'val') THEN 'val' ELSE 'test' END AS held_out_split
    FROM folders GROUP BY dataset
),
mentions AS (
    SELECT dataset, label AS species, 'train' AS place FROM folders WHERE split = 'train'
    UNION SELECT dataset, label, 'held out' FROM folders JOIN datasets USING (dataset) WHERE split = held_out_split
    UNION SELECT dataset, species, 'meta' FROM entries WHERE species IS NOT NULL
)
SELECT dataset, species, held_out_split, bool_or(place = 'train') AS in_train,
       bool_or(place = 'held out') AS in_held_out, bool_or(place = 'meta') AS in_meta
FROM mentions JOIN datasets USING (dataset) GROUP BY dataset, species, held_out_split HAVING count(*) < 3
"""

SPLIT_OVERLAP_BY_NAME = f"""
WITH {FILES_AND_FOLDERS}
SELECT dataset, regexp_replace(file_name, '[.][^.]*$', '') AS unique_id, list_sort(list(DISTINCT split)) AS splits,
       list_sort(list(DISTINCT label)) AS labels, count(*) AS n_files
FROM files GROUP BY dataset, unique_id HAVING count(DISTINCT split) > 1
"""

SPLIT_OVERLAP_BY_CONTENT = f"""
WITH {FILES_AND_FOLDERS}
SELECT h.file_path, count(*) AS n_train_copies, min(t.file_path) AS first_train_path,
       bool_or(t.file_name = h.file_name) AS same_name, bool_or(t.label = h.label) AS same_label
FROM files h JOIN files t ON t.dataset = h.dataset AND t.content = h.content
WHERE h.split <> 'train' AND t.split = 'train' AND octet_length(h.content) > 0
GROUP BY h.file_path
"""
