"""Command-line interface: ``routetally <job> [<source>] <target> [options]``."""

import argparse
import logging
from collections.abc import Sequence

from routetally.commands import COMMANDS, format_query_list
from routetally.functions.times import MINUTE
from routetally.jobs.compaction import FILE_BYTES
from routetally.jobs.ingest import FILE_COUNT
from routetally.options import DELAY_SECONDS, INTERVAL_SECONDS, SLIDING, TOP_N
from routetally.plans import named_queries
from routetally.session import build_session
from routetally.sinks.csv import SAVE_MODES
from routetally.sinks.upsert_table import BUCKETS
from routetally.validation import OptionError

_LOG = logging.getLogger(__name__)


class _HelpFormatter(
    argparse.ArgumentDefaultsHelpFormatter, argparse.RawDescriptionHelpFormatter
):
    """Help formatter that shows option defaults and preserves line breaks in descriptions."""


def _parse_limit(text: str) -> int | None:
    """Parse an integer limit, returning ``None`` (no limit) for 0."""
    return int(text) or None


_PATH_HELP = {
    "source": "path or URI of the input",
    "target": "path or URI of the output folder",
}

_OPTIONS = {
    "top-n": dict(type=int, default=TOP_N, help="how many places to keep"),
    "file-count": dict(
        type=_parse_limit,
        default=FILE_COUNT,
        help="files to write; 0 writes one per task, unshuffled",
    ),
    "mode": dict(
        choices=SAVE_MODES, default="overwrite", help="what to do with existing output"
    ),
    "window": dict(
        dest="window_seconds",
        type=int,
        default=SLIDING.width,
        help="how long a window lasts",
    ),
    "slide": dict(
        dest="slide_seconds",
        type=int,
        default=SLIDING.slide,
        help="how often a window starts",
    ),
    "delay": dict(
        dest="delay_seconds",
        type=int,
        default=DELAY_SECONDS,
        help="how long to wait for late records",
    ),
    "forget-after": dict(
        dest="delay_seconds", type=int, help="close windows so long after their end"
    ),
    "gap": dict(
        dest="gap_seconds",
        type=int,
        default=MINUTE,
        help="the longest silence within a session",
    ),
    "interval": dict(
        type=int, default=INTERVAL_SECONDS, help="seconds between looks for new files"
    ),
    "files-per-batch": dict(type=int, help="limit each batch to so many files"),
    "batch-bytes": dict(type=int, help="limit each batch to so many bytes"),
    "buckets": dict(
        type=int,
        default=BUCKETS,
        help="into how many buckets the job's tables are cut by key",
    ),
    "file-bytes": dict(type=int, default=FILE_BYTES, help="how large a file may get"),
    "versions-kept": dict(
        type=int, default=2, help="how many of the newest versions are to stay readable"
    ),
    "drain": dict(
        action="store_true", help="stop when the files that are there have been read"
    ),
    "parquet": dict(
        action="store_true", help="the source holds Parquet files instead of CSV"
    ),
    "camel-case": dict(
        action="store_true",
        help="the source's headers are spelled like sourceAirportId",
    ),
    "camel-case-output": dict(
        action="store_true", help="spell the written headers like sourceAirportId"
    ),
    "by-header": dict(
        action="store_true",
        help="read each file by its own header, and list those that lack a column",
    ),
    "routes": dict(required=True, help="folder of route CSV files"),
    "airports": dict(required=True, help="Parquet table of airports"),
    "name": dict(
        required=True,
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of the queries below",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job_name = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("routetally").setLevel(logging.INFO)
    _LOG.info("%s: starting with %s", job_name, args)
    try:
        COMMANDS[job_name].run(build_session(f"routetally {job_name}"), **args)
    except OptionError as error:
        parser.error(str(error))
    _LOG.info("%s: finished", job_name)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, each accepting only that job's options."""
    parser = argparse.ArgumentParser(
        prog="routetally", description="Airport popularity from airline routes."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name,
            help=command.description.splitlines()[0],
            description=command.description,
            epilog=format_query_list() if "name" in command.options else None,
            allow_abbrev=False,
            formatter_class=_HelpFormatter,
        )
        for path in command.paths:
            job_parser.add_argument(path, help=_PATH_HELP[path])
        for option in command.options:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
