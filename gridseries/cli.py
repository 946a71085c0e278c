"""Command-line interface with one subcommand per job and an option for each supported job parameter."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import UnionType

from gridseries.jobs import Job, get_all_jobs
from gridseries.operators.columns import SchemaError
from gridseries.session import LOG, start_session
from gridseries.sources.output import TableWriter

_TYPE_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job named on the command line. ``jobs`` defaults to all grid feed jobs."""
    jobs = jobs or get_all_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    name, job = args["job"], jobs[args["job"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    LOG.setLevel(logging.INFO)

    spark = start_session(args["master"])
    job_kwargs = _build_job_kwargs(job, args)
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args["output"]
    try:
        result_df = job(spark, args["input"], **job_kwargs)
    except (FileNotFoundError, SchemaError) as error:
        raise SystemExit(f"gridseries: error: {error}") from error
    writer = TableWriter(spark, args["output"])
    if args["save_result"]:
        row_count = writer.table(f"results/{name}", result_df).count()
        LOG.info("wrote %d rows to %s", row_count, writer.path(f"results/{name}"))


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridseries", description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds the feeds"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables and models"
        )
        subparser.add_argument(
            "--master", help="a Spark master URL; leave out under spark-submit"
        )
        subparser.add_argument(
            "--save-result",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="also write the table that the job returns to results/JOB",
        )
        for parameter in _get_keyword_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: object, default: object
) -> None:
    """Add a CLI option if the parameter's type is a supported scalar, a string sequence or a mapping."""
    kind = typing.get_args(kind)[0] if isinstance(kind, UnionType) else kind
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": argparse.SUPPRESS, "help": f"default: {default}"}
    if kind is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif kind in _TYPE_PARSERS:
        parser.add_argument(flag, type=_TYPE_PARSERS[kind], **common_kwargs)
    elif kind in (tuple[str, ...], Sequence[str]):
        parser.add_argument(flag, nargs="+", **common_kwargs)
    elif typing.get_origin(kind) is Mapping:
        parser.add_argument(
            flag, type=_parse_json_object, metavar="JSON", **common_kwargs
        )


def _parse_json_object(text: str) -> dict:
    try:
        if isinstance(value := json.loads(text), dict):
            return value
    except json.JSONDecodeError as error:
        raise argparse.ArgumentTypeError(f"expected a JSON object: {error}") from error
    raise argparse.ArgumentTypeError("expected a JSON object")


def _build_job_kwargs(job: Job, args: dict[str, object]) -> dict[str, object]:
    job_kwargs = {}
    for parameter in _get_keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            names = {
                field.name for field in dataclasses.fields(parameter.default)
            } & args.keys()
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **{name: args[name] for name in names}
            )
        elif parameter.name in args:
            job_kwargs[parameter.name] = args[parameter.name]
    return job_kwargs


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
