"""Run one job from the command line:

    python -m kassabok <job> <ledger folder> [--set NAME=VALUE] [--out PATH] [--show N] [--master URL]

Without --out the first N result rows are printed; with --out the result is written as
Parquet to PATH. --set gives the job a parameter and can be repeated, as in
`account_statement LEDGER --set user_id=101 --set year=2025`; a list is written 1,2,3.
`python -m kassabok --list` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kassabok.plans import balance_jobs, insight_jobs, ledger_jobs, report_jobs, stream_jobs
from kassabok.session import build_session

_MODULES = (report_jobs, balance_jobs, ledger_jobs, stream_jobs, insight_jobs)


def jobs() -> dict:
    """Every job function of the plans modules: public functions taking (spark, root, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE as a name and a whole number, a text, or a list of them."""
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    parts = [int(p) if p.lstrip("-").isdecimal() else p for p in value.split(",")]
    return name, parts if len(parts) > 1 else parts[0]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kassabok", description="Run a ledger job over a ledger folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ledger folder; see --list")
    unknown = {name for name, _ in args.set} - set(inspect.signature(available[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.root, **dict(args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
