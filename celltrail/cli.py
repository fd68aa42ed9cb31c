"""Command-line interface: one subcommand per job, with options derived from its signature, plus a query runner."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from celltrail.jobs import exports, features, loading, modelling, updates
from celltrail.learning.families import FAMILIES
from celltrail.operators.outliers import METHODS
from celltrail.queries import get_query_catalogue
from celltrail.settings import Settings, check_settings, logging_as_set, overridden
from celltrail.sources.commits import MergeOnReadTable
from celltrail.sources.storage import require_absent, save_table
from celltrail.streaming import aggregates, deliveries

JOBS = {
    "workday-features": exports.build_workday_features,
    "workday-extract": exports.extract_workdays,
    "movement": exports.validate_movement,
    "geo-clusters": exports.cluster_places,
    "behaviour-clusters": exports.cluster_behaviour,
    "weekly-features": features.build_weekly_features,
    "number-lines": loading.number_lines,
    "audit-files": loading.audit_call_files,
    "ingest-files": loading.ingest_call_files,
    "validate-records": loading.validate_records,
    "load-typed": loading.load_typed_records,
    "load-labels": loading.load_labels,
    "extract-histories": loading.extract_histories,
    "week-features": features.build_week_features,
    "cluster-features": features.build_cluster_features,
    "places": features.learn_places,
    "segments": features.segment_population,
    "tariff-sketches": features.sketch_tariff_reach,
    "device-profiles": features.build_device_profiles,
    "device-features": features.build_device_features,
    "term-vectors": features.build_term_vectors,
    "dense-vectors": features.build_dense_vectors,
    "split": modelling.split_labelled,
    "train": modelling.train_on_apps,
    "train-routines": modelling.train_on_routines,
    "predict": modelling.predict,
    "train-predict": modelling.train_and_predict,
    "merge-late": updates.merge_late_records,
    "upsert-weeks": updates.upsert_weekly_activity,
    "refresh-clusters": updates.refresh_geo_clusters,
    "refit-areas": updates.refit_area_centres,
}
STREAMS = {
    "stream-extract": deliveries.WorkdayExtract,
    "stream-alerts": deliveries.MovementAlerts,
    "stream-centres": deliveries.AreaCentres,
    "stream-weeks": aggregates.WeeklyActivity,
    "stream-positions": aggregates.LastPosition,
    "stream-load": aggregates.AreaLoad,
    "stream-sessions": aggregates.AppSessions,
}
# The flags and help text for each job parameter. A parameter without a default is a required option.
CLI_OPTIONS = {
    "input_path": ("-i --input", "file or folder to read"),
    "output_path": ("-o --output", "folder to write"),
    "temp_path": (
        "-t --temp",
        "folder for temporary data, which every executor can reach",
    ),
    "records_path": ("--records", "Parquet table of call records"),
    "late_path": ("--late", "Parquet table of late records"),
    "labels_path": ("--labels", "Parquet table of label lines"),
    "areas_path": ("--areas", "Parquet table of service areas"),
    "model_path": ("--model", "output folder of the train or train-routines command"),
    "method": ("-m --method", "how outlying readings are found"),
    "families": ("--families", "model families to try"),
    "from_extract": ("--from-extract", "read a workday extract instead of raw records"),
    "single_file": ("--single-file", "write one CSV file instead of one per task"),
    "gzip": ("--gzip", "compress the CSV files that are written"),
    "interval": (
        "--interval",
        "keep running and look for files this often, such as '1 minute'",
    ),
    "files_per_batch": (
        "--files-per-batch",
        "most files in one batch; not for streams of deliveries",
    ),
}
OPTION_KWARGS = {
    "method": {"choices": METHODS},
    "families": {"choices": FAMILIES, "nargs": "+"},
    "from_extract": {"action": "store_true"},
    "single_file": {"action": argparse.BooleanOptionalAction},
    "gzip": {"action": "store_true"},
    "files_per_batch": {"type": int},
}


def _get_doc_summary(target: Callable) -> str:
    return inspect.getdoc(target).splitlines()[0].replace("%", "%%")


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for name, param in inspect.signature(function).parameters.items()
        if name not in ("spark", "self")
    ]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="celltrail", description="Analytics for call records and app logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, params: Sequence[inspect.Parameter] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for param in params:
            flags, help_text = CLI_OPTIONS[param.name]
            required_or_default = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            extra_kwargs = OPTION_KWARGS.get(param.name, {})
            subparser.add_argument(
                *flags.split(),
                dest=param.name,
                help=help_text,
                **required_or_default,
                **extra_kwargs,
            )
        subparser.add_argument(
            "--set",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a setting",
        )
        subparser.add_argument(
            "--spark-ui",
            action="store_true",
            help="serve Spark's web page while the command runs",
        )
        return subparser

    for name, job in JOBS.items():
        add_command(name, _get_doc_summary(job), _get_parameters(job))
    for name, stream_cls in STREAMS.items():
        add_command(
            name,
            _get_doc_summary(stream_cls),
            _get_parameters(stream_cls.start) + _get_parameters(stream_cls),
        )
    query_cmd = add_command(
        "query",
        "Run a ready-made query over a data folder, and show or store its result.",
    )
    query_cmd.add_argument(
        "name",
        choices=sorted(get_query_catalogue()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument(
        "-d", "--data", required=True, help="folder of <table>.parquet files or folders"
    )
    query_cmd.add_argument("-o", "--output", help="folder for the result as Parquet")
    superseded_cmd = add_command(
        "superseded",
        "List the folders of a maintained or live table that are no longer read.",
    )
    superseded_cmd.add_argument(
        "table", help="the folder that holds the table's commits"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    def get_kwargs(function: Callable) -> dict[str, object]:
        return {
            param.name: getattr(args, param.name) for param in _get_parameters(function)
        }

    with overridden(spark, **dict(args.set)), logging_as_set(spark):
        check_settings(spark)
        if job := JOBS.get(args.command):
            job(spark, **get_kwargs(job))
        elif stream_cls := STREAMS.get(args.command):
            stream_cls(spark, **get_kwargs(stream_cls)).start(
                **get_kwargs(stream_cls.start)
            ).awaitTermination()
        elif args.command == "superseded":
            for directory in MergeOnReadTable(spark, args.table).superseded():
                print(directory)
        elif args.output:
            require_absent(spark, args.output)
            save_table(get_query_catalogue()[args.name](spark, args.data), args.output)
        else:
            get_query_catalogue()[args.name](spark, args.data).show()


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        Settings.parse(dict(args.set))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("celltrail").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"celltrail {args.command}")
    with builder.config("spark.ui.enabled", args.spark_ui).getOrCreate() as spark:
        try:
            run(spark, args)
        except FileExistsError as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
