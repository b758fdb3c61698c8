"""Command line: ``python -m loanstar JOB FOLDER [--set NAME=VALUE ...] [--rows N]``.

Prints a job's result.  ``--set`` passes a job parameter, for example
``--set grade=E`` for a dashboard or ``--set grades=A,B`` for a slicer.
"""

from __future__ import annotations

import argparse
import inspect

from loanstar import jobs
from loanstar.session import get_session


def main() -> None:
    names = sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="loanstar", description="Run one loan-book job and print its result.")
    parser.add_argument("job", choices=names)
    parser.add_argument("folder", help="folder with the loan book's Parquet tables")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    args = parser.parse_args()
    params = dict(item.split("=", 1) for item in args.set)
    spark = get_session(args.master)
    getattr(jobs, args.job)(spark, args.folder, **params).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
