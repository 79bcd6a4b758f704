"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from dockcast.plans import (
    bias,
    demand,
    drift,
    evaluation,
    explain,
    features,
    feeds,
    forecasting,
    ingest,
    profiles,
    promotion,
    quality,
    serving,
    stages,
    training,
    trips,
    usage,
    weather,
)
from dockcast.session import build_session
from dockcast.streaming.alert_events import AlertEventStream
from dockcast.streaming.availability import (
    AvailabilityStream,
    CurrentAvailabilityStream,
)
from dockcast.streaming.closed_periods import ClosedPeriodStream, repair_metric_means
from dockcast.streaming.demand import HourlyDemandStream
from dockcast.streaming.drift import DriftMonitorStream
from dockcast.streaming.job import StreamJob
from dockcast.streaming.metrics import MetricAlertStream, MetricWindowStream
from dockcast.streaming.scoring import ScoringStream
from dockcast.streaming.trips import CleanTripsStream

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        stages.archives_to_demand,
        stages.archives_to_model,
        stages.stored_weather_merge,
        stages.stored_demand,
        stages.stored_training_input,
        ingest.load_landed_archives,
        ingest.republish_months,
        ingest.incremental_month_load,
        ingest.redelivered_archive_upsert,
        ingest.zip_csv_scan,
        ingest.archive_audit,
        ingest.required_columns,
        ingest.type_conformance,
        trips.clean_trips,
        trips.cleaning_funnel,
        trips.parse_trip_times,
        trips.simultaneous_starts,
        trips.export_complete_trips,
        trips.scan_ragged_trips,
        trips.csv_scan_tolerant,
        trips.station_mapping_export,
        trips.month_range_scan,
        trips.latest_month_scan,
        weather.weather_observations,
        weather.html_table_rows,
        weather.html_summary_pivot,
        weather.trips_with_weather,
        weather.nearest_time_join,
        weather.asof_join_backward,
        weather.monthly_weather_merge,
        weather.previous_month_weather_merge,
        weather.nearest_site_join,
        weather.normalized_name_join,
        weather.trips_with_local_weather,
        weather.nearest_local_weather,
        weather.join_coverage_audit,
        weather.weather_day_coverage,
        feeds.station_feed_scan,
        feeds.station_availability,
        demand.station_hour_demand,
        demand.incremental_demand_merge,
        demand.build_training_input,
        demand.load_trainer_csv,
        demand.union_periods,
        demand.training_station_hours,
        demand.resample_frequency,
        demand.frequency_cohorts,
        demand.cohort_semi_join,
        usage.weather_usage_report,
        usage.availability_vs_demand,
        features.demand_features,
        features.forecast_features,
        features.random_split,
        features.oversample_rare,
        features.impute_and_scale,
        features.impute_and_encode,
        quality.monthly_quality_report,
        quality.latest_month_checks,
        quality.raw_trip_contract,
        quality.feature_contract,
        quality.unexpected_values,
        quality.repeated_ride_ids,
        quality.head_per_group,
        quality.infer_contract,
        quality.inferred_contract_anomalies,
        profiles.numeric_profile,
        profiles.numeric_histograms,
        profiles.string_profile,
        profiles.approx_monthly_quantiles,
        profiles.approx_distinct_profile,
        profiles.approx_frequent_values,
        drift.drift_report,
        drift.category_drift,
        drift.retrain_signal,
        training.linear_regression,
        training.nonnegative_regression,
        training.tree_regression,
        training.fully_grown_tree,
        training.forest_regression,
        training.fully_grown_forest,
        training.linear_grid_search,
        training.tree_grid_search,
        training.train_from_raw_trips,
        forecasting.demand_forecast,
        bias.slice_bias_audit,
        bias.rare_station_retrain,
        bias.cohort_models,
        bias.group_fairness,
        evaluation.regression_metrics,
        evaluation.slice_metrics,
        evaluation.select_model,
        evaluation.run_log,
        promotion.train_and_promote,
        promotion.drift_triggered_retrain,
        promotion.promotion_gate,
        promotion.latest_model_versions,
        explain.shap_values,
        explain.feature_importance,
        explain.model_sensitivity,
        serving.batch_score,
        serving.form_predictions,
        serving.model_decay_monitor,
        repair_metric_means,
    )
}

STREAMS: dict[str, type[StreamJob]] = {
    "clean_trips_stream": CleanTripsStream,
    "availability_stream": AvailabilityStream,
    "current_availability_upsert": CurrentAvailabilityStream,
    "hourly_demand_stream": HourlyDemandStream,
    "drift_monitor_stream": DriftMonitorStream,
    "metric_window_mean": MetricWindowStream,
    "metric_alert": MetricAlertStream,
    "metric_alert_events": AlertEventStream,
    "closed_metric_periods": ClosedPeriodStream,
    "stream_score": ScoringStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then show or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dockcast").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.set)
    result_df = run(build_session(args.master, spark_conf), args)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    elif args.show:
        result_df.show(args.show)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all batch and streaming jobs."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--save-to", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    parser = argparse.ArgumentParser(
        prog="dockcast", description="Bike-share demand analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (JOBS | STREAMS).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for param in _get_cli_parameters(job) + (
            _get_cli_parameters(job.run) if name in STREAMS else []
        ):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_argument_options(param)
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments."""

    def build_kwargs(func: Callable) -> dict[str, Any]:
        return {
            param.name: getattr(args, param.name) for param in _get_cli_parameters(func)
        }

    if stream_cls := STREAMS.get(args.job):
        return stream_cls(spark, **build_kwargs(stream_cls)).run(
            **build_kwargs(stream_cls.run)
        )
    return JOBS[args.job](spark, **build_kwargs(JOBS[args.job]))


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func, eval_str=True).parameters.values()
    return [param for param in params if param.name not in ("self", "spark")]


def _build_argument_options(param: inspect.Parameter) -> dict[str, Any]:
    options: dict[str, Any] = {"required": param.default is param.empty}
    if param.default not in (param.empty, None):
        options |= {"default": param.default, "help": "default: %(default)s"}
    arg_type = param.annotation
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        arg_type, options["nargs"] = get_args(arg_type)[0], "+"
    return options | {
        "type": (
            date.fromisoformat
            if arg_type is date
            else getattr(arg_type, "parse", arg_type)
        )
    }
