"""Command-line interface with one subcommand per job, callable from any scheduler."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from clickstar.cli.arguments import build_parser
from clickstar.plans.compaction import CompactionError
from clickstar.plans.retention import ArchivalError
from clickstar.quality.checks import CheckFailed
from clickstar.session import build_session
from clickstar.sources.fencing import Superseded


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a check failed or a newer run fenced off this one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickstar").setLevel(logging.INFO)
    try:
        args.run(build_session(f"clickstar {args.command}"), args)
    except (CheckFailed, ArchivalError, CompactionError, Superseded) as exc:
        print(f"FAILED: {exc}", file=sys.stderr)
        return 1
    return 0
