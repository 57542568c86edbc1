"""CLI entry point for the corpus jobs: ``python -m quarterbook.llm <job> --input <corpus folder>``."""

import argparse
import sys

from quarterbook.catalog import jobs
from quarterbook.cli import add_job_commands, main


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per corpus job, each with its own options."""
    parser = argparse.ArgumentParser(
        prog="quarterbook.llm", description="Spark jobs for training corpora."
    )
    add_job_commands(
        parser.add_subparsers(
            dest="command", metavar="<job>", required=True
        ).add_parser,
        jobs(["llm"]),
    )
    return parser


if __name__ == "__main__":
    sys.exit(main(parser=build_parser()))
