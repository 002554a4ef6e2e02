"""Run one job from the command line and write its result to <output>/results/<job>."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from roadtide.jobs.catalog import all_jobs
from roadtide.runtime import build_session
from roadtide.sources.warehouse import Warehouse

# Options shared by all jobs.
_COUNT_OPTIONS = {
    "--zip-clusters": "number of clusters of home zip codes",
    "--facility-clusters": "number of clusters of facilities",
    "--seed": "seed of all that is learned",
    "--iterations": "passes of clustering from the fixed start",
    "--learning-iterations": "the most passes of learned clustering",
    "--links-per-tile": "the most road links in one tile of the network",
}
_FLAG_OPTIONS = {
    "--resume": "keep the stages that are already finished in the output folder",
    "--respell-zips": "also accept zip codes with spaces, leading zeros or a suffix",
    "--learned": "learn the clusters instead of using the fixed start",
    "--stored-clusters": "take the labels from the cluster tables in the output folder",
}
# argparse settings for job-specific parameters, keyed by type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    str | None: {"type": str},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[int]: {"type": int, "nargs": "+"},
    datetime.date | None: {"type": datetime.date.fromisoformat},
}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--input", dest="input_dir", required=True, help="folder of raw tables"
    )
    parser.add_argument(
        "--output", dest="output_dir", required=True, help="folder to write to"
    )
    for flag, help_text in _COUNT_OPTIONS.items():
        parser.add_argument(flag, help=help_text, **_ARGPARSE_KWARGS_BY_TYPE[int])
    for flag, help_text in _FLAG_OPTIONS.items():
        parser.add_argument(flag, help=help_text, **_ARGPARSE_KWARGS_BY_TYPE[bool])
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            parser.add_argument(
                "--" + name.replace("_", "-"),
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="roadtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadtide").setLevel(logging.INFO)
    spark, name = build_session(), options.pop("job")
    result_df = jobs[name](spark, **options)
    Warehouse(spark, options["output_dir"]).write(f"results/{name}", result_df)
