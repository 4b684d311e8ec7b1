"""Run a job from the command line with `python -m eigenmill JOB DATA_DIR`, or through spark-submit."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from eigenmill import plans, streaming
from eigenmill.session import build_session
from eigenmill.sources.storage import Folder


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name, discovered from `__all__` in the modules under `plans` and `streaming`."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            registry |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return registry


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    available = available or jobs()
    job_summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in available.items()
    )
    parser = argparse.ArgumentParser(
        prog="eigenmill",
        description="Run a job and show the first rows of its result.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output-dir", help="where the job keeps its own tables, models and progress"
    )
    parser.add_argument(
        "--result-dir", help="store the whole result in a new run under this folder"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="the job's other parameters, as a JSON object",
    )
    args = parser.parse_args(argv)

    job = available[args.job]
    options = args.options | (
        {"output_dir": args.output_dir} if args.output_dir else {}
    )
    if unknown_options := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown_options))}")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("eigenmill").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = job(spark, args.data_dir, **options)
    if args.result_dir:
        with Folder(spark, args.result_dir).new_run() as run_folder:
            result_df = run_folder.write_table("result", result_df)
    result_df.show()
