"""DuckDB SQL that computes the repaired means, assuming points landed in arrival order."""

CORRECTED_MEANS = """
SELECT period_seconds, deployment, metric, window_start, count(*) FILTER (timely) AS timely_points,
       avg(value) FILTER (timely) AS published_mean, count(*) FILTER (NOT timely) AS late_points,
       avg(value) AS mean_value
FROM (SELECT *, time_bucket(to_seconds(period_seconds), ts) AS window_start,
             received_at < window_start + to_seconds(period_seconds + 300) AS timely
      FROM (SELECT *, unnest([30, 60]) AS period_seconds
            FROM (SELECT DISTINCT ON (point_id) * FROM metric_points) WHERE isfinite(value)))
GROUP BY ALL"""
