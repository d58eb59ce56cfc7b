"""DuckDB reference queries for the evaluation jobs, computed from one logit row per sample and class."""

from sporeprint.plans.species_meta_sql import META_ENTRIES_CTES

SCORES_CTES = """
usable AS (
    SELECT * FROM image_features
    WHERE len(features) = 32 AND len(list_filter(features, lambda x: isfinite(x))) = 32
),
logits AS (
    SELECT sample_id, split, species, checkpoint_name, head, class_idx, class_name,
           list_sum(list_transform(features, lambda x, i: CAST(x AS DOUBLE) * weights[i])) + bias AS logit
    FROM usable JOIN head_weights ON len(features) = len(weights)
),
ranked AS (
    SELECT *, row_number() OVER (one_head ORDER BY logit DESC, class_idx) AS place,
           logit - max(logit) OVER one_head AS shifted
    FROM logits WINDOW one_head AS (PARTITION BY sample_id, checkpoint_name, head)
),
scores AS (
    SELECT *, shifted - ln(sum(exp(shifted)) OVER (PARTITION BY sample_id, checkpoint_name, head)) AS log_probability
    FROM ranked
),
outcomes AS (
    SELECT checkpoint_name, sample_id, species,
           min(class_name) FILTER (head = 'species' AND place = 1) AS predicted,
           min(class_name) FILTER (head = 'genus' AND place = 1) AS predicted_genus,
           min(place) FILTER (head = 'species' AND class_name = species) AS true_place,
           -min(log_probability) FILTER (head = 'species' AND class_name = species) AS loss
    FROM scores WHERE split = 'val' AND species IS NOT NULL GROUP BY checkpoint_name, sample_id, species
)"""

_WITH_GENERA_CTES = f"""
{SCORES_CTES}, {META_ENTRIES_CTES},
with_genera AS (
    SELECT o.*, t.genus, p.genus AS genus_of_predicted
    FROM outcomes o
    LEFT JOIN genera t ON t.dataset = 'photos_main' AND t.species = o.species
    LEFT JOIN genera p ON p.dataset = 'photos_main' AND p.species = o.predicted
)"""

SCORE_HEADS = f"""
WITH {SCORES_CTES},
heads AS (
    SELECT sample_id, head, list(logit ORDER BY class_idx) AS all_logits, arg_min(class_idx, place) AS idx
    FROM ranked WHERE checkpoint_name = 'ckpt_main' GROUP BY sample_id, head
)
SELECT f.sample_id, s.all_logits AS species_logits, s.idx AS species_idx,
       g.all_logits AS genus_logits, g.idx AS genus_idx
FROM image_features f
LEFT JOIN heads s ON s.sample_id = f.sample_id AND s.head = 'species'
LEFT JOIN heads g ON g.sample_id = f.sample_id AND g.head = 'genus'
"""

PREDICT_TOP5 = f"""
WITH {SCORES_CTES}
SELECT sample_id, CAST(place AS INTEGER) AS place, class_idx, class_name, exp(log_probability) AS probability
FROM scores WHERE checkpoint_name = 'ckpt_main' AND head = 'species' AND place <= 5
"""

EVALUATE_CHECKPOINTS = f"""
WITH {SCORES_CTES}
SELECT checkpoint_name, count(*) AS n_samples, count(*) - count(true_place) AS n_unknown, avg(loss) AS loss,
       {", ".join(f"count(*) FILTER (true_place <= {k}) / count(*) AS top_{k}_acc" for k in range(1, 6))}
FROM outcomes GROUP BY checkpoint_name
"""

PER_SPECIES_ACCURACY = f"""
WITH {SCORES_CTES},
main AS (SELECT * FROM outcomes WHERE checkpoint_name = 'ckpt_main'),
listed AS (
    SELECT species FROM main
    UNION SELECT class_name FROM head_weights WHERE checkpoint_name = 'ckpt_main' AND head = 'species'
)
SELECT l.species,
       (SELECT count(*) FROM usable u WHERE u.split = 'train' AND u.species = l.species) AS n_train,
       count(m.sample_id) AS n_val,
       (SELECT count(*) FROM main p WHERE p.predicted = l.species) AS n_predicted,
       count(*) FILTER (true_place = 1) / nullif(count(m.sample_id), 0) AS top_1_acc,
       count(*) FILTER (true_place <= 5) / nullif(count(m.sample_id), 0) AS top_5_acc
FROM listed l LEFT JOIN main m ON m.species = l.species GROUP BY l.species
"""

CONFUSION_PAIRS = f"""
WITH {_WITH_GENERA_CTES}
SELECT species, predicted, count(*) AS n_samples, count(*) / sum(count(*)) OVER (PARTITION BY species) AS share,
       genus = genus_of_predicted AS same_genus
FROM with_genera WHERE checkpoint_name = 'ckpt_main'
GROUP BY species, predicted, genus, genus_of_predicted QUALIFY species <> predicted
"""

GENUS_ACCURACY = f"""
WITH {_WITH_GENERA_CTES}
SELECT checkpoint_name, count(*) AS n_samples,
       count(*) FILTER (predicted_genus = genus) / count(*) AS genus_head_acc,
       count(*) FILTER (genus_of_predicted = genus) / count(*) AS via_species_acc,
       count(*) FILTER (genus_of_predicted = predicted_genus) / count(*) AS agreement
FROM with_genera WHERE genus IS NOT NULL AND predicted_genus IS NOT NULL GROUP BY checkpoint_name
"""

COMPARE_CHECKPOINTS = f"""
WITH {SCORES_CTES}
SELECT a.checkpoint_name AS checkpoint_a, b.checkpoint_name AS checkpoint_b,
       count(*) FILTER (a.predicted = a.species AND b.predicted = a.species) AS both_right,
       count(*) FILTER (a.predicted = a.species AND b.predicted <> a.species) AS only_a_right,
       count(*) FILTER (a.predicted <> a.species AND b.predicted = a.species) AS only_b_right,
       count(*) FILTER (a.predicted <> a.species AND b.predicted <> a.species) AS both_wrong,
       count(*) FILTER (a.predicted = b.predicted) AS same_prediction
FROM outcomes a JOIN outcomes b ON a.sample_id = b.sample_id AND a.checkpoint_name < b.checkpoint_name
GROUP BY a.checkpoint_name, b.checkpoint_name
"""
