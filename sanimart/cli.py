"""Run any job from the command line. Job parameters are exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from sanimart.jobs import discover_jobs
from sanimart.session import create_session
from sanimart.sources.readers import FileLayout

CONVERTERS = {int: int, float: float, datetime: datetime.fromisoformat}


def _add_job_subparser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.add_argument(
        "source", help="folder of source files; a warehouse if no feed is read"
    )
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name == "target":
            parser.add_argument(
                "--target", help="warehouse folder; without it, a trial run"
            )
        elif parameter.name == "layout":
            parser.add_argument("--separator", default=FileLayout.separator)
            parser.add_argument("--encoding", default=FileLayout.encoding)
            parser.add_argument(
                "--single-line", action="store_true", help="no quoted line breaks"
            )
            parser.add_argument(
                "--column",
                nargs=2,
                action="append",
                default=[],
                metavar=("DECLARED", "IN_FILE"),
            )
        else:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=CONVERTERS.get(parameter.annotation, str),
                nargs="+" if isinstance(parameter.default, tuple) else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="sanimart", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)

    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    if "column" in options:
        text_options = map(options.pop, ("separator", "encoding", "single_line"))
        options["layout"] = FileLayout(dict(options.pop("column")), *text_options)
    try:
        result = job(spark or create_session(), **options)
    except (FileNotFoundError, ValueError) as exc:
        parser.error(str(exc))
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
