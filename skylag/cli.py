"""Command-line interface with one subcommand per scheduled job, plus one to run a named query."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag import schemas
from skylag.jobs import (
    collect,
    explore,
    ingest,
    merge,
    monitor,
    predict,
    train,
    training_table,
)
from skylag.models.boosting import Budget
from skylag.models.bundles import trained_on
from skylag.models.classifier import ROUTINE_BUDGET
from skylag.models.search import DEFAULT_SEARCH, SearchSize
from skylag.operators.coverage import (
    BACKFILL_WINDOW,
    DAILY_LOAD_WINDOW,
    JOB_WINDOWS,
    SCORING_WINDOW,
    FULL_FEED_WINDOW,
)
from skylag.operators.monitoring import DEFAULT_RETRAIN_POLICY, RetrainPolicy
from skylag.operators.movements import to_analysis_schema
from skylag.operators.outcomes import label_final_predictions
from skylag.operators.traffic import EXTRACT_ROWS, latest_flights
from skylag.plans.catalog import named_queries
from skylag.runtime import build_session
from skylag.sources import extract
from skylag.sources.airlines import read_airlines
from skylag.sources.feeds import HttpSource
from skylag.sources.inputs import read_parquet
from skylag.sources.warehouse import TRAINING, Warehouse
from skylag.streaming import boards, cycle, flights, quality, scoring
from skylag.streaming.landing import LandingZone

_WINDOWS = {**JOB_WINDOWS, "all": FULL_FEED_WINDOW}

# Streaming jobs that need no model, with the landing zones that each one reads.
_STREAMS = {
    "boards": (boards.mirror_boards, ["replies"]),
    "revisions": (boards.track_revisions, ["replies"]),
    "punctuality": (flights.track_punctuality, ["departures"]),
    "links": (flights.track_links, ["departures", "arrivals"]),
    "quality": (quality.track_confusion, ["predictions", "departures"]),
}

_OPTIONS = {
    "warehouse": {
        "required": True,
        "help": "folder of the stored tables, models and reports",
    },
    "run-date": {"required": True, "type": date.fromisoformat, "help": "yyyy-mm-dd"},
    "run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "yyyy-mm-ddThh:mm:ss",
    },
    "cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "learn from before this",
    },
    "feeds": {"required": True, "help": "Parquet table of the feeds"},
    "airlines": {"required": True, "help": "CSV file of the airlines"},
    "extract": {"required": True, "help": "location of the CSV extract"},
    "replies": {"help": "Parquet table of replies (default: those landed by fetch)"},
    "training-rows": {
        "help": "Parquet table of training rows (default: the training table)"
    },
    "tuned-in": {
        "help": "report folder of a run whose best settings to reuse (default: search)"
    },
    "search-trees": {
        "type": int,
        "default": DEFAULT_SEARCH.trees,
        "help": "per fit of the search",
    },
    "max-bins": {
        "type": int,
        "help": "thresholds to try per feature (default: every value)",
    },
    "max-trees": {"type": int, "default": ROUTINE_BUDGET.max_trees},
    "patience": {"type": int, "default": ROUTINE_BUDGET.patience, "help": "in trees"},
    "tolerance": {
        "type": float,
        "default": ROUTINE_BUDGET.tolerance,
        "help": "AUC gain to ignore",
    },
    "view": {
        "default": training_table.TRAINING_VIEW,
        "help": "name of the training view",
    },
    "job": {"required": True, "choices": _STREAMS},
    "arrivals": {"help": "folder in which arrivals land"},
    "departures": {"help": "folder in which departures land"},
    "predictions": {"help": "folder in which predictions land"},
    "every": {
        "help": 'how often to poll, such as "1 hour" (default: end when caught up)'
    },
    "since": {
        "type": date.fromisoformat,
        "help": "first date to update (default: all)",
    },
    "bundle": {"help": "name of a saved bundle (default: the newest)"},
    "days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "dates to update (default: all)",
    },
    "window": {
        "choices": _WINDOWS,
        "default": "daily",
        "help": "which boards to fetch",
    },
    "pause": {
        "type": float,
        "default": collect.REQUEST_DELAY_SECONDS,
        "help": "in seconds",
    },
    "connections": {"type": int, "help": "parallel requests (default: one per core)"},
    "rows": {"type": int, "default": EXTRACT_ROWS},
    "window-days": {"type": int, "default": DEFAULT_RETRAIN_POLICY.window_days},
    "baseline": {
        "type": float,
        "default": DEFAULT_RETRAIN_POLICY.baseline,
        "help": "expected AUC",
    },
    "allowance": {
        "type": float,
        "default": DEFAULT_RETRAIN_POLICY.allowance,
        "help": "tolerated fall",
    },
    "name": {"required": True, "choices": named_queries(), "metavar": "NAME"},
    "data": {"required": True, "help": "folder of the input tables"},
    "output": {
        "help": "new Parquet folder for the result (default: show the first rows)"
    },
}
_TRAINING_BUDGET_OPTIONS = ("max-trees", "patience", "tolerance")
_QUALITY_RULE_OPTIONS = ("window-days", "baseline", "allowance")
_SEARCH_OPTIONS = ("tuned-in", "search-trees", "max-bins")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _read_replies(
    warehouse: Warehouse, args: Namespace, days: Collection[date] | None
) -> DataFrame:
    """Read the replies for the board dates in `days`, or for all dates if it is None."""
    if not args.replies:
        return collect.read_landed_replies(warehouse, days)
    replies = read_parquet(warehouse.spark, args.replies, schemas.BOARD_REPLIES)
    return replies.filter(F.col("request_date").isin(*days)) if days else replies


def _get_landing_zone(warehouse: Warehouse, args: Namespace, name: str) -> LandingZone:
    if not getattr(args, name) and name != "replies":
        raise SystemExit(f"this stream needs --{name}")
    return LandingZone(getattr(args, name) or warehouse.path_of(collect.LANDING_PATH))


def _bundle(warehouse: Warehouse, args: Namespace) -> str:
    return args.bundle or train.bundle_store(warehouse).newest()


def _build_training_budget(args: Namespace) -> Budget:
    return Budget(args.max_trees, args.patience, args.tolerance)


def _build_quality_rule(args: Namespace) -> RetrainPolicy:
    return RetrainPolicy(args.window_days, args.baseline, args.allowance)


@_register_command(
    "fetch", "warehouse", "feeds", "run-date", "window", "pause", "connections"
)
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch boards from the feeds and write the replies to the landing zone."""
    feeds = read_parquet(spark, args.feeds, schemas.FEEDS)
    window = _WINDOWS[args.window]
    warehouse = Warehouse(spark, args.warehouse)
    collect.fetch_boards(
        feeds,
        args.run_date,
        HttpSource(),
        warehouse,
        window,
        args.pause,
        args.connections,
    )


@_register_command("backfill", "warehouse", "run-date", "replies")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the 91 days before the run date into the flight tables."""
    warehouse = Warehouse(spark, args.warehouse)
    replies = _read_replies(warehouse, args, BACKFILL_WINDOW.days([args.run_date]))
    ingest.backfill(replies, args.run_date, warehouse)


@_register_command("load-day", "warehouse", "feeds", "run-date", "replies")
def _load_day(spark: SparkSession, args: Namespace) -> None:
    """Append the day before the run date to the flight tables."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = read_parquet(spark, args.feeds, schemas.FEEDS)
    replies = _read_replies(warehouse, args, DAILY_LOAD_WINDOW.days([args.run_date]))
    ingest.load_day(replies, args.run_date, warehouse, feeds)


@_register_command("replace-days", "warehouse", "feeds", "replies", "days")
def _replace_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the stored days covered by refetched boards."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = read_parquet(spark, args.feeds, schemas.FEEDS)
    ingest.overwrite_covered_slices(
        feeds, _read_replies(warehouse, args, args.days), warehouse
    )


@_register_command("validate", "warehouse", "replies", "days")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the replies that cannot be loaded, and show counts by verdict."""
    warehouse = Warehouse(spark, args.warehouse)
    verdicts = collect.validate_replies(
        _read_replies(warehouse, args, args.days), warehouse
    )
    verdicts.groupBy("verdict").count().show()


@_register_command("merge", "warehouse", "replies", "days")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert replies into the current flights table, seeding it from the flight tables if new."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.table(merge.CURRENT_FLIGHTS).log.count():
        merge.initialize_current_flights(warehouse.movements(), warehouse)
    merge.merge_days(_read_replies(warehouse, args, args.days), warehouse)


@_register_command("update-dashboard", "warehouse", "days")
def _update_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Recompute the airline performance table."""
    warehouse = Warehouse(spark, args.warehouse)
    explore.update_airline_performance(
        to_analysis_schema(warehouse.movements(args.days)), warehouse
    )


@_register_command("export", "warehouse", "extract", "rows")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the latest stored flights as a CSV extract."""
    flights = to_analysis_schema(Warehouse(spark, args.warehouse).movements())
    extract.write_extract(latest_flights(flights, args.rows), args.extract)


@_register_command("explore", "warehouse", "extract")
def _explore(spark: SparkSession, args: Namespace) -> None:
    """Run the exploratory analysis on a CSV extract."""
    lines = extract.read_lines(spark, args.extract)
    explore.analyze_extract(lines, Warehouse(spark, args.warehouse)).show()


@_register_command(
    "publish-training", "warehouse", "airlines", "run-date", "replies", "view"
)
def _publish_training(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a warehouse: backfill it, build the training table and publish it as a view."""
    warehouse = Warehouse(spark, args.warehouse)
    airlines = read_airlines(spark, args.airlines)
    replies = _read_replies(warehouse, args, BACKFILL_WINDOW.days([args.run_date]))
    training_table.publish_from_boards(
        replies, airlines, args.run_date, warehouse, args.view
    )


@_register_command("refresh-training", "warehouse", "airlines", "view")
def _refresh_training(spark: SparkSession, args: Namespace) -> None:
    """Refresh the training table from the flight tables and publish it as a view."""
    warehouse = Warehouse(spark, args.warehouse)
    training_table.refresh(read_airlines(spark, args.airlines), warehouse)
    warehouse.publish(args.view, TRAINING)


@_register_command(
    "train", "warehouse", "run-date", "view", "training-rows", *_SEARCH_OPTIONS
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Tune and train the classifier, save it, and print the bundle's name."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.training_rows:
        training_rows = spark.read.parquet(args.training_rows)
    else:
        training_rows = training_table.read_training_rows_with_ids(warehouse, args.view)
    best_params = (
        train.load_best_settings(spark, args.tuned_in) if args.tuned_in else None
    )
    search_size = SearchSize(trees=args.search_trees, max_bins=args.max_bins)
    print(
        train.train(
            training_rows, args.run_date, warehouse, search_size, tuned=best_params
        ).bundle_name
    )


@_register_command(
    "train-first", "warehouse", "run-date", "view", *_TRAINING_BUDGET_OPTIONS
)
def _train_first(spark: SparkSession, args: Namespace) -> None:
    """Train without tuning on a published training view, and print the bundle's name."""
    warehouse = Warehouse(spark, args.warehouse)
    budget = _build_training_budget(args)
    print(
        train.train_first_model(
            args.run_date, warehouse, args.view, budget=budget
        ).bundle_name
    )


@_register_command("retrain", "warehouse", "cutoff", *_TRAINING_BUDGET_OPTIONS)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train without tuning on the departures before a cutoff, and print the bundle's name."""
    warehouse = Warehouse(spark, args.warehouse)
    history = warehouse.table(TRAINING).read()
    print(
        train.retrain(
            history, args.cutoff, warehouse, budget=_build_training_budget(args)
        ).bundle_name
    )


@_register_command(
    "retrain-on-drift",
    "warehouse",
    "bundle",
    *_QUALITY_RULE_OPTIONS,
    *_TRAINING_BUDGET_OPTIONS,
)
def _retrain_on_drift(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a bundle on the days since it was trained, and retrain after each drift alert."""
    warehouse = Warehouse(spark, args.warehouse)
    bundle_name = _bundle(warehouse, args)
    history = warehouse.table(TRAINING).read()
    training_date = trained_on(bundle_name)
    labelled = label_final_predictions(
        *monitor.read_predictions_and_departures(warehouse, training_date)
    )
    eval_rows = labelled.filter(F.col("prediction_date").cast("date") >= training_date)
    training_rows = history.filter(
        F.col("scheduled_departure").cast("date") < training_date
    )
    model = monitor.DeployedModel(eval_rows, training_rows, bundle_name, training_date)
    daily_metrics = monitor.retrain_while_degrading(
        model,
        history,
        warehouse,
        _build_quality_rule(args),
        _build_training_budget(args),
    )
    daily_metrics.orderBy("flight_date", ascending=False).show()


@_register_command("predict", "warehouse", "airlines", "run-time", "bundle", "replies")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score the coming week's departures and append the results to the predictions table."""
    warehouse = Warehouse(spark, args.warehouse)
    replies = _read_replies(
        warehouse, args, SCORING_WINDOW.days([args.run_time.date()])
    )
    predict.predict(
        replies, args.airlines, args.run_time, _bundle(warehouse, args), warehouse
    )


@_register_command("monitor", "warehouse", "since", *_QUALITY_RULE_OPTIONS)
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Update the model quality table and show the latest daily metrics."""
    warehouse = Warehouse(spark, args.warehouse)
    policy = _build_quality_rule(args)
    inputs = monitor.read_predictions_and_departures(
        warehouse, args.since and policy.window_start(args.since)
    )
    daily_metrics = monitor.track_quality(*inputs, warehouse, policy, args.since)
    daily_metrics.orderBy("flight_date", ascending=False).show()


@_register_command("calibrate", "warehouse", "since")
def _calibrate(spark: SparkSession, args: Namespace) -> None:
    """Save and show the calibration table that maps each model's scores to probabilities."""
    warehouse = Warehouse(spark, args.warehouse)
    monitor.calibrate(
        *monitor.read_predictions_and_departures(warehouse, args.since), warehouse
    ).show()


@_register_command(
    "stream",
    "warehouse",
    "job",
    "replies",
    "arrivals",
    "departures",
    "predictions",
    "every",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates one table as new files arrive."""
    warehouse, (job, input_names) = Warehouse(spark, args.warehouse), _STREAMS[args.job]
    landing_zones = (_get_landing_zone(warehouse, args, name) for name in input_names)
    job(*landing_zones, warehouse, every=args.every).awaitTermination()


@_register_command(
    "score-nightly", "warehouse", "airlines", "bundle", "replies", "every"
)
def _score_nightly(spark: SparkSession, args: Namespace) -> None:
    """Run scoring for each night on which replies arrive."""
    warehouse = Warehouse(spark, args.warehouse)
    landing_zone = _get_landing_zone(warehouse, args, "replies")
    bundle_name = _bundle(warehouse, args)
    scoring.score_nightly(
        landing_zone, args.airlines, bundle_name, warehouse, args.every
    ).awaitTermination()


@_register_command("run-nights", "warehouse", "airlines", "bundle", "replies", "every")
def _run_nightly_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Validate, merge, score and evaluate for each night on which replies arrive."""
    warehouse = Warehouse(spark, args.warehouse)
    landing_zone = _get_landing_zone(warehouse, args, "replies")
    bundle_name = _bundle(warehouse, args)
    cycle.run_nightly_pipeline(
        landing_zone, args.airlines, bundle_name, warehouse, args.every
    ).awaitTermination()


@_register_command("query", "name", "data", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in named_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skylag")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if handler is _query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and cluster settings come from `spark-submit`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skylag").setLevel(logging.INFO)
    args.run(build_session(), args)
