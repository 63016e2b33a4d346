"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from zonepulse import schemas
from zonepulse.jobs import features, hourly, live, messages, serving, studies, training
from zonepulse.model.ensemble import Ensemble
from zonepulse.model.experiments import BASE_INPUTS
from zonepulse.model.settings import ModelSettings, read_settings
from zonepulse.model.tuning import N_TRIALS
from zonepulse.operators.splits import N_FOLDS
from zonepulse.operators.zone_state import LatePolicy
from zonepulse.session import get_session
from zonepulse.sources.tables import (
    CANDIDATE_TABLE,
    FEATURE_TABLE,
    HOURLY_TABLE,
    read_table,
    write_table,
)
from zonepulse.sources.topics import read_messages, read_message_stream
from zonepulse.sources.trips import read_trip_stream
from zonepulse.spec import MODEL_FEATURE_COLUMNS
from zonepulse.streaming.activity import track_activity
from zonepulse.streaming.consumer import ZoneConsumer
from zonepulse.streaming.counts import count_messages, count_trips_from_files
from zonepulse.streaming.outputs import ALL_OUTPUTS, FEATURE_STORE

log = logging.getLogger("zonepulse")

Command = Callable[[SparkSession, argparse.Namespace], object]

_OUTPUTS = {output.name: output for output in ALL_OUTPUTS}

_ARGUMENTS = {
    "trips": dict(help="folder of monthly trip files"),
    "hourly": dict(help="stored hourly table"),
    "features": dict(help="stored feature table"),
    "candidates": dict(help="stored candidate feature table"),
    "model": dict(help="stored model"),
    "topic": dict(help="folder of messages, or kafka://host:port/topic"),
    "store": dict(help="folder of the live tables and their checkpoints"),
    "requests": dict(help="Parquet log of prediction requests"),
    "zones": dict(help="zone list, as CSV or Parquet"),
    "zone_ids": dict(help="one zone id, or several separated by commas"),
    "output": dict(help="folder in which to store the results"),
    "--weekday-base": dict(
        type=int, choices=(0, 1), default=0, help="the number of Monday"
    ),
    "--settings": dict(
        help="model settings as JSON, such as the best_settings that 'tune' stores"
    ),
    "--inputs": dict(
        nargs="+", help="the features to use as model inputs, if not the usual ones"
    ),
    "--trials": dict(type=int, default=N_TRIALS, help="number of settings to try"),
    "--folds": dict(type=int, default=N_FOLDS, help="number of time-ordered folds"),
    "--replace-model-in": dict(
        help="model folder in which to store the refitted best model"
    ),
    "--live": dict(
        action="store_true", help="keep running instead of ending once caught up"
    ),
    "--batch-size": dict(
        type=int, help="most files, or Kafka messages, in a micro-batch"
    ),
    "--late": dict(
        choices=[policy.value for policy in LatePolicy],
        default="fold",
        help="late-message policy",
    ),
    "--keep": dict(
        nargs="+",
        choices=_OUTPUTS,
        default=[FEATURE_STORE.name],
        help="the tables to keep",
    ),
    "--model": dict(help="stored model, needed to keep predictions"),
    "--warm-start": dict(
        help="stored hourly table from which the first start takes its state"
    ),
    "--compare": dict(
        nargs="*", type=int, help="up to nine zones to compare, if not the busiest"
    ),
    "--session": dict(
        type=int, default=0, help="the dashboard session whose history to extend"
    ),
}

_COMMANDS: list[tuple[str, Sequence[str], Command]] = []


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS.append((name, arguments, handler))
        return handler

    return decorator


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> ModelSettings:
    return read_settings(spark, args.settings) if args.settings else ModelSettings()


def _read_topic_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_message_stream(spark, args.topic, args.batch_size)


@_register_command("preprocess", "trips", "output")
def _preprocess(spark, args):
    """Turn monthly trip files into the gap-free hourly table."""
    hourly.preprocess(spark, args.trips, args.output)


@_register_command("merge", "trips", "output")
def _merge(spark, args):
    """Merge newly delivered trip files into the hourly table."""
    hourly.merge_delivery(spark, args.trips, args.output)


@_register_command("features", "hourly", "output", "--weekday-base")
def _features(spark, args):
    """Build the feature table from the hourly table."""
    features.store_features(spark, args.hourly, args.output, args.weekday_base)


@_register_command("refresh", "hourly", "output", "--weekday-base")
def _refresh(spark, args):
    """Bring the feature table up to date after a merge."""
    features.refresh_features(spark, args.hourly, args.output, args.weekday_base)


@_register_command("candidates", "hourly", "output", "--weekday-base")
def _candidates(spark, args):
    """Build the wider feature table for the ablation study, and for models that read lag_24."""
    features.store_candidates(spark, args.hourly, args.output, args.weekday_base)


@_register_command("train", "features", "output", "--settings", "--inputs")
def _train(spark, args):
    """Fit the model, and store it with its error reports."""
    training.train(
        spark,
        args.features,
        args.output,
        _load_settings(spark, args),
        args.inputs or MODEL_FEATURE_COLUMNS,
    )


@_register_command("retrain", "trips", "output", "--settings")
def _retrain(spark, args):
    """Run preprocess, features and train in turn."""
    training.retrain(spark, args.trips, args.output, _load_settings(spark, args))


@_register_command("evaluate", "model", "features", "output")
def _evaluate(spark, args):
    """Report a stored model's errors over the last two weeks."""
    training.evaluate(spark, args.model, args.features, args.output)


@_register_command("importance", "model", "features", "output")
def _importance(spark, args):
    """Rank a stored model's inputs by gain, splits and Shapley values."""
    studies.study_importance(spark, args.model, args.features, args.output)


@_register_command("cross-validate", "features", "output", "--settings", "--folds")
def _cross_validate(spark, args):
    """Estimate the model's error over successive time windows."""
    studies.study_folds(
        FEATURE_TABLE.read(spark, args.features),
        args.output,
        _load_settings(spark, args),
        args.folds,
    )


@_register_command("ablate", "candidates", "output", "--settings", "--inputs")
def _ablate(spark, args):
    """Measure the accuracy that is lost without each input."""
    candidates_df = CANDIDATE_TABLE.read(spark, args.candidates)
    studies.study_ablation(
        candidates_df,
        args.output,
        _load_settings(spark, args),
        args.inputs or BASE_INPUTS,
    )


@_register_command("select", "hourly", "output", "--settings")
def _select(spark, args):
    """Choose the model's inputs by pruning and adding."""
    studies.study_selection(
        HOURLY_TABLE.read(spark, args.hourly), args.output, _load_settings(spark, args)
    )


@_register_command(
    "tune",
    "features",
    "output",
    "--settings",
    "--trials",
    "--folds",
    "--replace-model-in",
)
def _tune(spark, args):
    """Search for better settings by time-ordered cross-validation."""
    features_df = FEATURE_TABLE.read(spark, args.features)
    baseline = _load_settings(spark, args)
    studies.tune(
        features_df,
        args.output,
        args.trials,
        args.folds,
        baseline,
        replace_model_in=args.replace_model_in,
    )


@_register_command("publish", "trips", "topic")
def _publish(spark, args):
    """Publish recorded trips as messages, in time order."""
    messages.publish(spark, args.trips, args.topic)


@_register_command("validate", "topic", "output")
def _validate(spark, args):
    """Decode the topic into a table, quarantining invalid messages by reason."""
    messages.validate_messages(spark, args.topic, args.output)


@_register_command(
    "consume",
    "topic",
    "store",
    "--live",
    "--batch-size",
    "--late",
    "--keep",
    "--model",
    "--warm-start",
)
def _consume(spark, args):
    """Keep each zone's state, the feature store and other live tables from the topic."""
    model = Ensemble.load(spark, args.model) if args.model else None
    consumer = ZoneConsumer(
        spark,
        args.store,
        [_OUTPUTS[name] for name in args.keep],
        LatePolicy(args.late),
        model,
    )
    if args.warm_start:
        consumer.warm_start(args.warm_start)
    consumer.start(_read_topic_stream(spark, args), args.live).awaitTermination()


@_register_command("count-messages", "topic", "store", "--live", "--batch-size")
def _count_messages(spark, args):
    """Keep counts per zone and event-time hour from the topic."""
    count_messages(
        _read_topic_stream(spark, args), args.store, args.live
    ).awaitTermination()


@_register_command("count-files", "trips", "store", "--live", "--batch-size")
def _count_files(spark, args):
    """Keep counts per zone and hour from trip files as they land."""
    count_trips_from_files(
        read_trip_stream(spark, args.trips, args.batch_size), args.store, args.live
    ).awaitTermination()


@_register_command("activity", "topic", "store", "--live", "--batch-size")
def _activity(spark, args):
    """Keep a record of messages processed and zones seen."""
    track_activity(
        _read_topic_stream(spark, args), args.store, live=args.live
    ).awaitTermination()


@_register_command("rebuild-store", "topic", "store", "--late")
def _rebuild_store(spark, args):
    """Rebuild the feature store from the retained messages."""
    messages.rebuild_store(spark, args.topic, args.store, LatePolicy(args.late))


@_register_command("predict", "zone_ids", "store", "model")
def _predict(spark, args):
    """Print the current prediction of each named zone, as one line of JSON."""
    responses_df = serving.predict_zones(spark, args.zone_ids, args.store, args.model)
    for (line,) in responses_df.selectExpr("to_json(struct(*))").collect():
        print(line)


@_register_command("serve", "requests", "store", "model", "output")
def _serve(spark, args):
    """Answer a log of prediction requests from the feature store."""
    requests_df = read_table(spark, args.requests, schemas.REQUESTS)
    write_table(
        serving.serve_requests(requests_df, args.store, args.model),
        args.output,
        "answers",
    )


@_register_command(
    "dashboard", "store", "model", "zones", "output", "--session", "--compare"
)
def _dashboard(spark, args):
    """Predict all zones, record the predictions, and store the dashboard's tables."""
    dashboard = serving.refresh_dashboard(
        spark, args.store, args.model, args.zones, args.session
    )
    for build_panel in (
        dashboard.top_zones,
        dashboard.timeline,
        dashboard.predicted_vs_actual,
    ):
        write_table(build_panel(), args.output, build_panel.__name__)
    write_table(dashboard.zone_comparison(args.compare), args.output, "zone_comparison")


@_register_command("quality", "requests", "topic", "model", "output")
def _quality(spark, args):
    """Report how missing, stale or wrong the answers to logged requests were."""
    requests_df = read_table(spark, args.requests, schemas.REQUESTS)
    serving.report_service_quality(
        requests_df, read_messages(spark, args.topic), args.model, args.output
    )


@_register_command("replay", "trips", "model", "output", "--batch-size")
def _replay(spark, args):
    """Publish recorded trips, consume them, and keep each hour's prediction and count."""
    live.replay(spark, args.trips, args.model, args.output, args.batch_size)


@_register_command(
    "roll-out",
    "hourly",
    "topic",
    "output",
    "--inputs",
    "--weekday-base",
    "--settings",
    "--live",
    "--batch-size",
)
def _roll_out(spark, args):
    """Fit a model on chosen inputs, and predict the topic with it."""
    feature_cols = args.inputs or MODEL_FEATURE_COLUMNS
    settings = _load_settings(spark, args)
    live.roll_out(
        args.hourly,
        _read_topic_stream(spark, args),
        args.output,
        feature_cols,
        args.weekday_base,
        settings,
        args.live,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonepulse", description="Hourly demand prediction per zone."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, arguments, handler in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return its exit code. On missing or invalid input, log a one-line error and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(spark or get_session(f"zonepulse {args.command}"), args)
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s failed: %s", args.command, exc)
        return 1
    return 0
