"""DuckDB reference queries for the final output of the monitoring streams, after all input is processed."""

from sporeprint.plans.evaluation_sql import SCORES_CTES
from sporeprint.plans.logged_outputs_sql import SAMPLE_SCORES_CTES
from sporeprint.plans.runs_sql import LOSS_PATIENCE

STREAM_CLASSIFY = f"""
WITH {SCORES_CTES},
best AS (SELECT * FROM scores WHERE checkpoint_name = 'ckpt_main' AND head = 'species' AND place = 1)
SELECT sample_id, class_name AS predicted, exp(log_probability) AS probability
FROM image_features LEFT JOIN best USING (sample_id)
"""

STREAM_EPOCH_ACCURACY = f"""
WITH {SAMPLE_SCORES_CTES}
SELECT run_id, epoch, phase, count(*) AS n_samples, avg(loss) AS species_loss,
       avg(CAST(true_rank = 1 AS DOUBLE)) AS top_1_acc, avg(CAST(true_rank <= 5 AS DOUBLE)) AS top_5_acc
FROM samples WHERE loss IS NOT NULL GROUP BY run_id, epoch, phase
"""

STREAM_EARLY_STOP = f"WITH RECURSIVE {LOSS_PATIENCE} SELECT * FROM verdicts"
