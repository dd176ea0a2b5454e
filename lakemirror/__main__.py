"""CLI entry point. Run ``python -m lakemirror <command> '<json>'`` or spark-submit this file."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

import lakemirror
from lakemirror.commands.arguments import BadArguments
from lakemirror.commands.compact import compact, tidy
from lakemirror.commands.job import job, format_job_help
from lakemirror.commands.sync import archive, backfill, sync
from lakemirror.commands.tables import cluster, count, export, fold, load, replay
from lakemirror.lake.mirror import NoSuchTable
from lakemirror.session import build_session

COMMANDS = (
    sync,
    backfill,
    archive,
    load,
    export,
    count,
    compact,
    tidy,
    fold,
    cluster,
    replay,
    job,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result as a line of JSON."""
    parser = argparse.ArgumentParser(prog="lakemirror", description=lakemirror.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=format_job_help() if command is job else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "argument", help="a JSON object with the command's settings"
        )
        subparser.set_defaults(command=command)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(lakemirror.__name__).setLevel(logging.INFO)
    spark = build_session(f"lakemirror {args.command.__name__}")
    try:
        print(json.dumps(args.command(spark, args.argument)))
    except (BadArguments, NoSuchTable) as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
