"""Run a ready-made corpus job over a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from skyledger.llm.queries import JOBS
from skyledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--inputs", required=True, help="folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
