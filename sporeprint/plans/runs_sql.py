"""DuckDB reference queries for the training run tracking jobs. Stateful rules use recursive CTEs over epochs."""

_VAL = "SELECT DISTINCT run_id, epoch, loss, accuracy FROM epoch_metrics WHERE phase = 'val'"
_STEP = "row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step"
_INFINITY = "CAST('infinity' AS DOUBLE)"

LOSS_PATIENCE = f"""
val AS (
    SELECT run_id, epoch, accuracy, CASE WHEN NOT isnan(loss) THEN loss ELSE {_INFINITY} END AS loss, {_STEP}
    FROM ({_VAL})
),
walk AS (
    SELECT run_id, step, epoch, loss AS best, 0 AS bad FROM val WHERE step = 1
    UNION ALL
    SELECT v.run_id, v.step, v.epoch, least(best, loss), CASE WHEN loss < best THEN 0 ELSE bad + 1 END
    FROM walk w JOIN val v ON v.run_id = w.run_id AND v.step = w.step + 1 WHERE bad < 5
),
verdicts AS (
    SELECT run_id, CASE WHEN bad = 5 THEN epoch END AS stop_epoch, nullif(best, {_INFINITY}) AS best_loss,
           bad AS bad_epochs
    FROM walk QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step DESC) = 1
)"""

EARLY_STOP_ON_LOSS = f"""
WITH RECURSIVE {LOSS_PATIENCE},
best AS (
    SELECT run_id, epoch AS best_epoch, accuracy AS best_accuracy FROM val JOIN verdicts USING (run_id)
    WHERE accuracy > 0 AND NOT isnan(accuracy) AND (stop_epoch IS NULL OR epoch < stop_epoch)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, epoch) = 1
)
SELECT run_id, n_epochs, stop_epoch, best_epoch, best_accuracy
FROM (SELECT run_id, CAST(count(*) AS INTEGER) AS n_epochs FROM val GROUP BY run_id)
JOIN verdicts USING (run_id) LEFT JOIN best USING (run_id)
"""

EARLY_STOP_ON_ACCURACY = f"""
WITH RECURSIVE val AS (SELECT *, {_STEP} FROM ({_VAL}) WHERE accuracy IS NOT NULL),
walk AS (
    SELECT DISTINCT run_id, CAST(0 AS BIGINT) AS step, 0 AS epoch, -{_INFINITY} AS best,
           CAST(NULL AS INTEGER) AS best_epoch, 0 AS bad
    FROM val
    UNION ALL
    SELECT run_id, step, epoch, CASE WHEN gains THEN accuracy ELSE best END,
           CASE WHEN gains THEN epoch ELSE best_epoch END, CASE WHEN gains THEN 0 ELSE bad + 1 END
    FROM (
        SELECT v.*, best, best_epoch, bad, NOT isnan(accuracy) AND accuracy - 5e-3 > best AS gains
        FROM walk w JOIN val v ON v.run_id = w.run_id AND v.step = w.step + 1 WHERE bad < 10
    )
)
SELECT run_id, CASE WHEN bad = 10 THEN epoch END AS stop_epoch, best_epoch AS restore_epoch,
       CASE WHEN best_epoch IS NOT NULL THEN best END AS restore_accuracy
FROM walk QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step DESC) = 1
"""

_SCHEDULE = f"""
WITH RECURSIVE val AS (
    SELECT v.*, patience, cooldown, min_delta, factor, {_STEP}
    FROM ({_VAL}) v JOIN training_runs USING (run_id) WHERE {{counted}}
),
walk AS (
    SELECT run_id, CAST(0 AS BIGINT) AS step, 0 AS epoch, {{worst}} AS best, 0 AS bad, 0 AS rest, lr, false AS fired
    FROM training_runs
    UNION ALL
    SELECT run_id, step, epoch, CASE WHEN gains THEN {{figure}} ELSE best END, CASE WHEN fires THEN 0 ELSE stalled END,
           CASE WHEN fires THEN cooldown ELSE greatest(rest - 1, 0) END,
           CASE WHEN fires AND {{worth_cutting}} THEN greatest(lr * factor, 1e-8) ELSE lr END, fires
    FROM (
        SELECT *, {{fires}} AS fires FROM (
            SELECT *, {{stalled}} AS stalled FROM (
                SELECT v.*, best, bad, rest, lr, coalesce(NOT isnan({{figure}}) AND {{gains}}, false) AS gains
                FROM walk w JOIN val v ON v.run_id = w.run_id AND v.step = w.step + 1
            )
        )
    )
)
SELECT run_id, epoch, fired AS {{flag}}, bad AS bad_epochs, lr AS next_lr FROM walk WHERE step > 0
"""

LR_PLATEAU_ON_LOSS = _SCHEDULE.format(
    figure="loss",
    counted="true",
    worst=_INFINITY,
    gains="loss < best * (1 - min_delta)",
    stalled="CASE WHEN gains OR rest > 0 THEN 0 ELSE bad + 1 END",
    fires="stalled > patience",
    worth_cutting="lr - greatest(lr * factor, 1e-8) > 1e-8",
    flag="plateau",
)

LR_PLATEAU_ON_ACCURACY = _SCHEDULE.format(
    figure="accuracy",
    counted="accuracy IS NOT NULL",
    worst=f"-{_INFINITY}",
    gains="accuracy > best + min_delta",
    stalled="CASE WHEN gains THEN 0 WHEN rest <= 1 THEN bad + 1 ELSE bad END",
    fires="NOT gains AND rest <= 1 AND stalled >= patience AND lr > 1e-8",
    worth_cutting="true",
    flag="reduced",
)

LEARNING_CURVES = f"""
WITH train AS (SELECT DISTINCT run_id, epoch, loss, accuracy FROM epoch_metrics WHERE phase = 'train'),
curves AS (
    SELECT run_id, epoch, t.loss AS train_loss, t.accuracy AS train_acc, v.loss AS val_loss, v.accuracy AS val_acc,
           greatest(max(CASE WHEN NOT isnan(v.accuracy) THEN v.accuracy ELSE 0 END)
                    OVER (PARTITION BY run_id ORDER BY epoch), 0) AS best_val_acc
    FROM train t FULL JOIN ({_VAL}) v USING (run_id, epoch)
)
SELECT *, best_val_acc > lag(best_val_acc, 1, 0) OVER (PARTITION BY run_id ORDER BY epoch) AS is_new_best FROM curves
"""

_DECIMALS = "CASE WHEN NOT isnan({0}) THEN printf('%.4f', {0}) ELSE 'nan' END"

TRAINING_LOG_LINES = f"""
SELECT DISTINCT run_id, epoch, phase, concat_ws(
    '  ',
    ' >> [Epoch ' || epoch || '/' || epochs || '] ',
    title || ' Loss: ' || {_DECIMALS.format("loss")},
    'Species Loss: ' || {_DECIMALS.format("species_loss")},
    'Genus Loss: ' || {_DECIMALS.format("genus_loss")},
    title || ' Acc: ' || {_DECIMALS.format("accuracy")},
    CASE WHEN phase = 'train' THEN 'Current lr: ' || coalesce(CAST(m.lr AS VARCHAR), 'nan') ELSE '' END
) AS line
FROM epoch_metrics m
JOIN training_runs USING (run_id)
JOIN (VALUES ('train', 'Train'), ('val', 'Val')) AS phases(phase, title) USING (phase)
"""

RUN_MANIFESTS = """
WITH RECURSIVE runs AS (
    SELECT *, strftime(started_at, '%Y%m%d_%H%M%S') AS stamp,
           CASE WHEN ended_at >= started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 END AS took
    FROM training_runs
),
placed AS (
    SELECT run_id, run_id AS root_run_id, model_name || '_' || stamp AS run_dir FROM runs WHERE parent_run_id IS NULL
    UNION ALL
    SELECT r.run_id, p.root_run_id, p.run_dir || '/tag_' || r.stamp
    FROM placed p JOIN runs r ON r.parent_run_id = p.run_id
)
SELECT run_id, root_run_id, run_dir,
       model_name || CASE WHEN stage = 'pretrain' THEN '_pt' ELSE '_ft' END || '_ep' || epochs || '_bs' || batch_size
           || '_lr' || CAST(lr AS VARCHAR) || '.pth' AS checkpoint_file,
       (took // 60) || 'm ' || (took % 60) || 's' AS elapsed,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(took), '%H:%M:%S') AS elapsed_clock
FROM runs LEFT JOIN placed USING (run_id)
"""

BEST_RUNS_BY_BACKBONE = f"""
SELECT r.model_name, r.stage, count(DISTINCT r.run_id) OVER (PARTITION BY r.model_name, r.stage) AS n_runs,
       r.run_id, epoch, accuracy, r.lr, p.lr AS parent_lr
FROM ({_VAL}) v JOIN training_runs r ON r.run_id = v.run_id LEFT JOIN training_runs p ON p.run_id = r.parent_run_id
WHERE accuracy > 0 AND NOT isnan(accuracy)
QUALIFY row_number() OVER (PARTITION BY r.model_name, r.stage ORDER BY accuracy DESC, r.run_id, epoch) = 1
"""

LABEL_MAP_MEMBERS = """
members AS (
    SELECT run_id, m.key AS name,
           CASE WHEN m.type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(m.value AS INTEGER) END AS idx
    FROM (
        SELECT run_id,
               CASE WHEN json_valid(label_map) AND regexp_matches(label_map, '^\\s*[{]') THEN label_map END AS label_map
        FROM training_runs
    ) AS readable, json_each(readable.label_map) AS m
)"""

CLASS_LABEL_LISTS = f"""
WITH {LABEL_MAP_MEMBERS},
valid AS (
    SELECT run_id, CAST(count(*) AS INTEGER) AS n_classes, list(name ORDER BY idx) AS class_labels
    FROM members GROUP BY run_id
    HAVING count(DISTINCT name) = count(*) AND count(DISTINCT idx) = count(*) AND min(idx) = 0 AND max(idx) < count(*)
)
SELECT run_id, n_classes IS NOT NULL AS is_valid, n_classes, class_labels
FROM training_runs LEFT JOIN valid USING (run_id)
"""
