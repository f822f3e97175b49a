"""Command-line interface with one subcommand per job and one flag per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from shelfshift.jobs import Job, discover_jobs
from shelfshift.session import cluster_session, local_session


def _iter_parameters(target: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each configurable parameter of a job or dataclass."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name not in ("spark", "data_dir"):
            param_type = hints[name]
            if isinstance(param_type, UnionType):
                (param_type,) = set(get_args(param_type)) - {NoneType}
            yield name, param_type, parameter.default


def _add_flags(parser: Any, target: Callable) -> None:
    for name, param_type, default in _iter_parameters(target):
        flag = f"--{name.replace('_', '-')}"
        flag_kwargs = {
            "default": default,
            "help": "optional" if default is None else f"default: {default}",
        }
        if is_dataclass(param_type):
            _add_flags(
                parser.add_argument_group(name, inspect.getdoc(param_type)), param_type
            )
        elif param_type is date:
            # Falling back to a fixed default date would make a scheduled job silently reprocess old data.
            parser.add_argument(
                flag,
                type=date.fromisoformat,
                required=default is not None,
                metavar="YYYY-MM-DD",
            )
        elif name == "out_dir":
            parser.add_argument(
                flag, required=True, help="folder for the job's results and logs"
            )
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **flag_kwargs
            )
        elif get_origin(param_type) is tuple:
            parser.add_argument(
                flag, type=get_args(param_type)[0], nargs="+", **flag_kwargs
            )
        else:
            parser.add_argument(flag, type=param_type, **flag_kwargs)


def _build_kwargs(args: argparse.Namespace, target: Callable) -> dict[str, Any]:
    kwargs = {}
    for name, param_type, _ in _iter_parameters(target):
        value = (
            param_type(**_build_kwargs(args, param_type))
            if is_dataclass(param_type)
            else getattr(args, name)
        )
        kwargs[name] = tuple(value) if isinstance(value, list) else value
    return kwargs


def parse(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> tuple[Job, dict[str, Any], argparse.Namespace]:
    """Return the selected job, its kwargs and all parsed flags. Exit with an error on missing or invalid flags."""
    parser = argparse.ArgumentParser(
        prog="shelfshift",
        description="Retail assortment analytics on Spark.",
        epilog="@FILE stands for the flags in that file, one per line. Later flags override earlier ones.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    jobs = jobs or discover_jobs()
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder of the tables, or catalog:<database>",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        _add_flags(subparser, job)
    args = parser.parse_args(argv)
    try:
        return jobs[args.job], _build_kwargs(args, jobs[args.job]), args
    except ValueError as error:
        parser.error(str(error))


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    job, kwargs, args = parse(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfshift").setLevel(logging.INFO)
    spark = (
        local_session(args.local)
        if args.local
        else cluster_session(f"shelfshift {args.job}")
    )
    result = job(spark, args.data_dir, **kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
