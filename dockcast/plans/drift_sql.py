"""DuckDB SQL for the results of the drift jobs."""

from dockcast.plans.demand_sql import FINITE_TRAINER_RIDES
from dockcast.plans.drift import REPORTED_FEATURES
from dockcast.plans.profiles_sql import cells
from dockcast.plans.weather_sql import TRIPS_WITH_WEATHER
from dockcast.schemas import TRAINER_STRING_COLUMNS


def change(old_expr: str, new_expr: str) -> str:
    """Build a SQL expression for the absolute percentage change from the old value."""
    return f"100 * abs({new_expr} - {old_expr}) / nullif(abs({old_expr}), 0)"


def aggregate_subquery(agg_expr: str, dataset: str = "training") -> str:
    """Build a scalar subquery that aggregates one dataset of ``training_input``."""
    return (
        f"(SELECT {agg_expr} FROM ({FINITE_TRAINER_RIDES}) WHERE dataset = '{dataset}')"
    )


FEATURE_MOMENTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature,
           {aggregate_subquery(f"avg({name})")} AS old_mean, {aggregate_subquery(f"avg({name})", "incoming")} AS new_mean,
           {aggregate_subquery(f"stddev_pop({name})")} AS old_std,
           {aggregate_subquery(f"stddev_pop({name})", "incoming")} AS new_std"""
    for name in REPORTED_FEATURES
)

DRIFT_REPORT = f"""
SELECT *, coalesce(bool_or(feature = 'duration' AND mean_drift
                           OR feature = 'temperature_f' AND moment_drift) OVER (), false) AS retrain
FROM (SELECT *, {change("old_mean", "new_mean")} AS mean_change_pct,
             {change("old_std", "new_std")} AS std_change_pct, mean_change_pct > 40 AS mean_drift,
             coalesce(mean_change_pct, 0) > 40 OR coalesce(std_change_pct, 0) > 40 AS moment_drift
      FROM ({FEATURE_MOMENTS}))"""

CATEGORY_DRIFT = f"""
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY count_change DESC, value))::INT AS rank,
       value, old_count, new_count, count_change
FROM (SELECT column_name AS feature, value, count(*) FILTER (dataset = 'training') AS old_count,
             count(*) FILTER (dataset = 'incoming') AS new_count,
             abs(new_count - old_count) AS count_change
      FROM ({cells("FROM training_input", "dataset", TRAINER_STRING_COLUMNS)})
      WHERE value IS NOT NULL AND dataset IN ('training', 'incoming')
      GROUP BY column_name, value)
QUALIFY rank <= 5"""


def _monthly_change(agg_expr: str) -> str:
    return change(aggregate_subquery(agg_expr), agg_expr)


RETRAIN_SIGNAL = f"""
SELECT *, greatest(duration_mean_pct, temperature_mean_pct, temperature_std_pct, 0) > 40 AS retrain
FROM (SELECT year_month, count(*) AS rides,
             {_monthly_change("avg(duration)")} AS duration_mean_pct,
             {_monthly_change("avg(temperature_f)")} AS temperature_mean_pct,
             {_monthly_change("stddev_pop(temperature_f)")} AS temperature_std_pct
      FROM ({TRIPS_WITH_WEATHER}) GROUP BY year_month)"""
