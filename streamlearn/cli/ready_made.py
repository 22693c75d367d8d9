"""Command for running the built-in jobs in `streamlearn.plans`."""

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from importlib import import_module
from inspect import getdoc, getmembers, isfunction, signature
from pkgutil import iter_modules
from textwrap import fill

from pyspark.sql import DataFrame, SparkSession

from streamlearn import plans
from streamlearn.cli.options import add_command
from streamlearn.streaming.job import print_preview


def discover_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `streamlearn.plans` that take `data_dir`, keyed by name."""
    modules = iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: func
        for module in modules
        for name, func in getmembers(import_module(module.name), isfunction)
        if not name.startswith("_") and "data_dir" in signature(func).parameters
    }


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in job on a folder of tables and write or preview its result."""
    result_df = discover_builtin_jobs()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        print_preview(result_df)


def add_commands(subparsers) -> None:
    jobs = discover_builtin_jobs()
    parser = add_command(subparsers, run)
    parser.add_argument(
        "name", choices=jobs, metavar="NAME", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="TABLES", help="folder with one NAME.parquet per table"
    )
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        ["jobs:", *(f"  {name}\n{_format_job_summary(jobs[name])}" for name in jobs)]
    )


def _format_job_summary(job: Callable) -> str:
    summary = getdoc(job).split("\n\n")[0].replace("%", "%%")
    return fill(summary, 78, initial_indent=" " * 6, subsequent_indent=" " * 6)
