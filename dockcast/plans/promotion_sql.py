"""DuckDB SQL equivalents of the model registry jobs."""

from dockcast.plans.trips_sql import finite_or_null

LATEST_MODEL_VERSIONS = f"""
SELECT model_name, model_version, run_id, algorithm, finished_at, {finite_or_null("val_mse")} AS val_mse,
       {finite_or_null("val_r2")} AS val_r2, count(*) OVER (PARTITION BY model_name) AS registered_runs
FROM model_runs WHERE model_version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, run_id DESC) = 1"""

PROMOTION_GATE = f"""
WITH RECURSIVE latest AS ({LATEST_MODEL_VERSIONS}),
waiting AS (
    SELECT r.run_id, model_name, {finite_or_null("r.val_r2")} AS val_r2,
           row_number() OVER (PARTITION BY model_name ORDER BY r.finished_at, r.run_id) AS turn
    FROM model_runs r LEFT JOIN latest l USING (model_name)
    WHERE r.model_version IS NULL AND (l.run_id IS NULL OR r.finished_at > l.finished_at)
), gate AS (
    SELECT w.*, l.run_id AS held_id, l.val_r2 AS held_r2, coalesce(l.model_version, 0) AS version,
           w.val_r2 IS NOT NULL AND (l.run_id IS NULL OR (w.val_r2 > l.val_r2) IS TRUE) AS promoted
    FROM waiting w LEFT JOIN latest l USING (model_name) WHERE turn = 1
    UNION ALL
    SELECT w.*, if(g.promoted, g.run_id, g.held_id) AS faced_id,
           if(g.promoted, g.val_r2, g.held_r2) AS faced_r2, g.version + g.promoted::INT,
           w.val_r2 IS NOT NULL AND (faced_id IS NULL OR (w.val_r2 > faced_r2) IS TRUE)
    FROM gate g JOIN waiting w ON w.model_name = g.model_name AND w.turn = g.turn + 1
)
SELECT run_id, model_name, val_r2, held_id AS incumbent_run_id, held_r2 AS incumbent_r2, promoted,
       CASE WHEN promoted THEN version + 1 END AS new_version
FROM gate"""
