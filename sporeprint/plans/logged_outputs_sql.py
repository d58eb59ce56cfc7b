"""DuckDB reference queries for the jobs that process logged logits."""

from sporeprint.plans.runs_sql import LABEL_MAP_MEMBERS

_SCORABLE_TEMPLATE = """coalesce(
    len(list_filter({0}_logits, lambda x: isfinite(x))) = len({0}_logits)
    AND {0}_label BETWEEN 0 AND len({0}_logits) - 1, false)"""

_HEAD_SCORES_TEMPLATE = """
    SELECT run_id, epoch, phase, sample_id, list(position ORDER BY place)[1:5] AS top5,
           1 / sum(exp(shifted)) AS confidence, CAST(min(place) FILTER (position = label) AS INTEGER) AS true_rank,
           ln(sum(exp(shifted))) - min(shifted) FILTER (position = label) AS loss
    FROM (
        SELECT *, logit - max(logit) OVER one_row AS shifted,
               row_number() OVER (one_row ORDER BY logit DESC, position) AS place
        FROM (
            SELECT run_id, epoch, phase, sample_id, {0}_label AS label, CAST(unnest({0}_logits) AS DOUBLE) AS logit,
                   CAST(unnest(range(len({0}_logits))) AS INTEGER) AS position
            FROM logged WHERE {1}
        )
        WINDOW one_row AS (PARTITION BY run_id, epoch, phase, sample_id)
    )
    GROUP BY run_id, epoch, phase, sample_id"""

SAMPLE_SCORES_CTES = f"""
logged AS (SELECT * FROM sample_logits QUALIFY row_number() OVER (PARTITION BY run_id, epoch, phase, sample_id) = 1),
species_scores AS ({_HEAD_SCORES_TEMPLATE.format("species", _SCORABLE_TEMPLATE.format("species"))}),
genus_scores AS ({_HEAD_SCORES_TEMPLATE.format("genus", _SCORABLE_TEMPLATE.format("species") + " AND " + _SCORABLE_TEMPLATE.format("genus"))}),
samples AS (
    SELECT run_id, epoch, phase, sample_id, batch_no, s.top5[1] AS predicted, s.confidence, s.top5, s.true_rank, s.loss,
           g.loss AS genus_loss
    FROM logged
    LEFT JOIN species_scores s USING (run_id, epoch, phase, sample_id)
    LEFT JOIN genus_scores g USING (run_id, epoch, phase, sample_id)
)"""

SAMPLE_LOSSES = f"""
WITH {SAMPLE_SCORES_CTES}
SELECT run_id, epoch, phase, sample_id, predicted, confidence, top5, true_rank, loss FROM samples
"""

EPOCH_SUMMARY = f"""
WITH {SAMPLE_SCORES_CTES}
SELECT run_id, epoch, phase, count(s.loss) AS n_samples, count(*) - count(s.loss) AS n_skipped,
       avg(s.loss) AS species_loss, CASE WHEN count(s.loss) > 0 THEN coalesce(avg(s.genus_loss), 0) END AS genus_loss,
       avg(s.loss) + coalesce(avg(s.genus_loss), 0) AS loss, avg(CAST(true_rank = 1 AS DOUBLE)) AS accuracy
FROM samples s GROUP BY run_id, epoch, phase
"""

BATCH_RUNNING_LOSS = f"""
WITH {SAMPLE_SCORES_CTES}
SELECT run_id, epoch, phase, batch_no, count(*) OVER batch AS n_samples, avg(loss) OVER batch AS batch_loss,
       avg(loss) OVER so_far AS running_loss, avg(CAST(true_rank = 1 AS DOUBLE)) OVER so_far AS running_accuracy
FROM samples WHERE loss IS NOT NULL
WINDOW batch AS (PARTITION BY run_id, epoch, phase, batch_no),
       so_far AS (PARTITION BY run_id, epoch, phase ORDER BY batch_no)
QUALIFY row_number() OVER batch = 1
"""

LOGGED_TOPK_ACCURACY = f"""
WITH {SAMPLE_SCORES_CTES}
SELECT run_id, epoch, count(*) AS n_samples,
       {", ".join(f"avg(CAST(true_rank <= {k} AS DOUBLE)) AS top_{k}_acc" for k in range(1, 6))}
FROM samples WHERE phase = 'val' AND loss IS NOT NULL GROUP BY run_id, epoch
"""

PAIR_PREDICTIONS = f"""
WITH {SAMPLE_SCORES_CTES}, {LABEL_MAP_MEMBERS},
final AS (SELECT * FROM samples WHERE phase = 'val' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)),
names AS (SELECT run_id, idx AS predicted, min(name) AS name FROM members GROUP BY run_id, idx)
SELECT run_id, sample_id, epoch, predicted AS predicted_idx, name AS predicted_species, species AS true_species,
       name = species AS correct
FROM final LEFT JOIN names USING (run_id, predicted) LEFT JOIN image_features USING (sample_id)
WHERE loss IS NOT NULL
"""
