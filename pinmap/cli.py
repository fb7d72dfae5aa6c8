"""CLI for `python -m pinmap <job> <arguments>`. Arguments are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery

from pinmap.jobs.outcome import Outcome
from pinmap.plans.catalog import JOBS, run_job
from pinmap.session import get_session
from pinmap.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its preview and metrics."""
    cli_args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pinmap").setLevel(logging.INFO)
    if "interval" in cli_args:
        cli_args["pace"] = TriggerConfig(
            cli_args["interval"], cli_args["files_per_batch"]
        )
    job_args, job_kwargs = [], {}
    for parameter in _get_job_parameters(JOBS[cli_args["job"]]):
        if parameter.kind is parameter.VAR_POSITIONAL:
            job_args += cli_args[parameter.name]
        elif parameter.default is parameter.empty:
            job_args.append(cli_args[parameter.name])
        else:
            job_kwargs[parameter.name] = cli_args[parameter.name]
    result = run_job(get_session(), cli_args["job"], *job_args, **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        _print_result(result)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pinmap")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            option = f"--{parameter.name.replace('_', '-')}"
            arg_type = parameter.annotation
            if parameter.kind is parameter.VAR_POSITIONAL:
                subparser.add_argument(parameter.name, type=arg_type, nargs="*")
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            elif arg_type is TriggerConfig:
                subparser.add_argument(
                    "--interval", help="keep running, e.g. '1 minute'"
                )
                subparser.add_argument(
                    "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
                )
            elif arg_type is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(option, type=arg_type, default=parameter.default)
    return parser


def _print_result(result: Outcome) -> None:
    if result.preview is not None:
        print(*result.preview.columns, sep="\t")
        for row in result.preview.toLocalIterator():
            print(*("" if value is None else value for value in row), sep="\t")
    for name, value in result.figures.items():
        print(f"{name}: {value}")
