"""Command-line interface with one subcommand per job, exposing its keyword-only parameters as options."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gradeflow.jobs import JOBS
from gradeflow.sources.output import OutputFolder


def _get_keyword_only_params(job: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_option(parser, field.name, field.type, field.default)
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type, *_ = typing.get_args(annotation) or [annotation]
        nargs = "+" if typing.get_origin(annotation) is Sequence else None
        optional_kwargs = {"default": default, "help": "default: %(default)s"}
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty
            else optional_kwargs
        )
        parser.add_argument(flag, type=value_type, nargs=nargs, **kwargs)


def _get_option_value(args: argparse.Namespace, name: str, annotation: type) -> object:
    if dataclasses.is_dataclass(annotation):
        return annotation(
            *[getattr(args, field.name) for field in dataclasses.fields(annotation)]
        )
    return getattr(args, name)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="gradeflow", description="Prepare, train and evaluate retinopathy graders."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder to write; a rerun replaces or resumes it",
        )
        for param in _get_keyword_only_params(job):
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result. If it has no `output_dir`, save the result under its name."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = {
        param.name: _get_option_value(args, param.name, param.annotation)
        for param in _get_keyword_only_params(job)
    }
    spark = SparkSession.builder.appName(f"gradeflow {args.job}").getOrCreate()
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, args.output, **job_kwargs)
    else:
        output = OutputFolder(spark, args.output, args.job)
        result_df = output.save(args.job, job(spark, args.input, **job_kwargs))
    result_df.show()
