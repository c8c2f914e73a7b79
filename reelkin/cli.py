"""Movie-to-movie similarity and recommendation jobs for Apache Spark."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkin import plans, streaming
from reelkin.operators.neighbors import COSINE_RULE, NeighborRule
from reelkin.operators.similarity import METRICS
from reelkin.plans.confirmation import DEFAULT_PARTITIONS, confirm_neighbors
from reelkin.plans.loading import load_catalog, load_ratings, validate_inputs
from reelkin.plans.presets import PRESETS, Preset
from reelkin.plans.similar_movies import publish_neighbors, report_similar_movies
from reelkin.session import create_session
from reelkin.sources import formats
from reelkin.sources.lines import ChangedInputError
from reelkin.storage.table import StoredTable, overwrite_table
from reelkin.streaming.batches import Pace

Job = Callable[..., DataFrame]

_LOADERS = {
    formats.SPACED_RATINGS: load_ratings,
    formats.COLON_RATINGS: load_ratings,
    formats.FLAG_CATALOG: load_catalog,
    formats.TAG_CATALOG: load_catalog,
}
_FORMATS = {line_format.name: line_format for line_format in _LOADERS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Returns 1 on malformed input in strict mode or if a loaded file changed."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session(f"reelkin {args.command}")
    try:
        args.run(spark, args)
    except formats.MalformedInputError as error:
        print(f"malformed input: {error}", file=sys.stderr)
        return 1
    except ChangedInputError as error:
        print(f"changed input: {error}", file=sys.stderr)
        return 1
    return 0


def get_table_jobs() -> dict[str, Job]:
    """Discover the public jobs whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                is_public_api = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_api and required == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelkin", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_text_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--output", required=True, help="folder for everything written"
        )
        command.add_argument(
            "--strict", action="store_true", help="stop at a malformed line"
        )
        command.set_defaults(run=handler)
        return command

    similar = add_text_command("similar", _similar)
    publish = add_text_command("publish", _publish)
    similar.add_argument("--target", type=int, help="the movie to find neighbours for")
    for command in (similar, publish):
        command.add_argument("--preset", choices=PRESETS, required=True)
        command.add_argument(
            "--ratings", required=True, help="path or URI of the rating lines"
        )
        command.add_argument(
            "--catalog", required=True, help="path or URI of the catalogue lines"
        )
        _add_rule_options(command)
    similar.add_argument(
        "--partitions", type=_positive, help="least number of shuffle partitions"
    )
    publish.add_argument(
        "--partitions", type=_positive, help="tasks for users and for pairs"
    )

    load = add_text_command("load", _load)
    load.add_argument("--format", choices=_FORMATS, required=True)
    load.add_argument("--input", required=True, help="path or URI of the lines")
    validate = add_text_command("validate", _validate)
    confirm = add_text_command("confirm", _confirm)
    for name in _FORMATS:
        path_kwargs = {"metavar": "PATH", "help": f"lines in the {name} format"}
        validate.add_argument(f"--{name}", **path_kwargs)
        confirm.add_argument(f"--{name}", required=True, **path_kwargs)
    _add_rule_options(confirm)
    confirm.add_argument(
        "--other-score-gt", type=float, help="--score-gt for the colon export"
    )
    confirm.add_argument(
        "--other-strength-gt", type=int, help="--strength-gt for the colon export"
    )
    confirm.add_argument(
        "--partitions",
        type=_positive,
        help=f"tasks for users and for pairs; default: {DEFAULT_PARTITIONS}",
    )

    run = commands.add_parser("run", help="Run a job on a folder of input tables.")
    job_commands = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(get_table_jobs().items()):
        description = inspect.getdoc(job)
        command = job_commands.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        command.description = description
        _add_job_options(command, job)
    return parser


def _add_rule_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--metric", choices=METRICS)
    command.add_argument(
        "--score-gt", type=float, help="the score that a neighbour must exceed"
    )
    command.add_argument(
        "--strength-gt", type=int, help="the co-rating count that it must exceed"
    )
    command.add_argument("--k", type=_positive, help="the length of a neighbour list")


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    """Expose a job's simple keyword arguments as CLI options with the same defaults."""
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument(
        "--output", required=True, help="folder for everything written"
    )
    command.set_defaults(run=partial(_run_job, job))
    for name, parameter in inspect.signature(job).parameters.items():
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if isinstance(default, NeighborRule):
            _add_rule_options(command)
        elif isinstance(default, Pace):
            command.add_argument("--files-per-batch", type=_positive)
            command.add_argument(
                "--poll-seconds", type=_positive, help="keep running at this pace"
            )
        elif isinstance(default, bool):
            command.add_argument(option, action="store_true")
        elif isinstance(default, datetime):
            command.add_argument(
                option, type=_utc_time, help=f"default: {default:%Y-%m-%d}, UTC"
            )
        elif isinstance(default, int | float | str):
            command.add_argument(option, type=type(default), help=f"default: {default}")
        elif name == "partitions":
            command.add_argument(
                option, type=_positive, help="tasks for users and for pairs"
            )


def _similar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the movies most similar to a target movie, from text files."""
    paths = (args.ratings, args.catalog, args.output)
    report_similar_movies(spark, *paths, _resolve_preset(args), strict=args.strict)
    report_df = StoredTable(spark, f"{args.output}/report", file_format="text").read()
    for row in report_df.toLocalIterator():
        print(row.value)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every movie's neighbours, from text files."""
    paths = (args.ratings, args.catalog, args.output)
    publish_neighbors(
        spark,
        *paths,
        _resolve_preset(args),
        strict=args.strict,
        partitions=args.partitions,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load rating or catalogue text files into a typed table."""
    line_format = _FORMATS[args.format]
    _LOADERS[line_format](
        spark, args.input, line_format, args.output, strict=args.strict
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the malformed lines of text files."""
    paths = {
        _FORMATS[name]: path
        for name, path in _get_provided_options(args, list(_FORMATS)).items()
    }
    if not paths:
        sys.exit("name at least one input to validate")
    validate_inputs(spark, paths, args.output, strict=args.strict)
    StoredTable(spark, f"{args.output}/line_counts").read().show()


def _confirm(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate neighbours from the space-delimited export against the colon-delimited export."""
    paths = {line_format: vars(args)[name] for name, line_format in _FORMATS.items()}
    options = _get_provided_options(
        args, ["other_score_gt", "other_strength_gt", "partitions", "strict"]
    )
    confirm_neighbors(
        spark, paths, args.output, rule=_apply_overrides(COSINE_RULE, args), **options
    )


def _run_job(job: Job, spark: SparkSession, args: argparse.Namespace) -> None:
    parameters = inspect.signature(job).parameters
    options = _get_provided_options(args, list(parameters))
    for name in parameters.keys() & {"rule", "pace"}:
        options[name] = _apply_overrides(parameters[name].default, args)
    if "output_dir" in parameters:
        options["output_dir"] = args.output
    overwrite_table(job(spark, args.data, **options), f"{args.output}/result").show()


def _resolve_preset(args: argparse.Namespace) -> Preset:
    preset = _apply_overrides(PRESETS[args.preset], args)
    return replace(preset, rule=_apply_overrides(preset.rule, args))


def _apply_overrides(config, args: argparse.Namespace):
    """Return a copy of the ``config`` dataclass with fields overridden by matching CLI options."""
    return replace(
        config, **_get_provided_options(args, [field.name for field in fields(config)])
    )


def _get_provided_options(args: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: vars(args)[name] for name in names if vars(args).get(name) is not None
    }


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
