"""Command-line interface: ``python -m shopweave JOB SOURCE [options]``.

Options are derived from each job's keyword parameters, so adding a job needs no changes here.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from shopweave import plans, streaming
from shopweave.session import build_session

Job = Callable[..., DataFrame]

_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "*"},
    "dict[str, Any]": {"type": json.loads, "metavar": "JSON"},
}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs defined in the ``plans`` and ``streaming`` packages."""
    return discover_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the modules' public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "shopweave", description="Run one job on a shop's data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "source", help="a data folder, a store, or export files as *.json"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
                **_OPTION_TYPES[parameter.annotation.partition(" | ")[0]],
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the requested job, then save its result as Parquet or show the first rows."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shopweave").setLevel(logging.INFO)

    job = jobs[options.pop("job")]
    output_dir = options.pop("save")
    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)
