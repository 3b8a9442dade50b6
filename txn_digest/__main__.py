"""Command line: run one job over a folder of landed tables.

    python -m txn_digest weekly_outbox_run --root /data/landed \\
        --as-of 2024-06-24T09:00:00 --out /shared/outbox --master yarn

Jobs that write tables (outbox, snapshots, ledgers, streams) write to
``--out``; any job's result can also be saved with ``--save`` as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime
from decimal import Decimal

from .plans import activity, confirmations, notices, quality, reports, text, tracking
from .session import build_session
from .streaming import jobs as streaming

MODULES = (confirmations, notices, reports, quality, activity, text, tracking, streaming)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="txn_digest")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("--root", required=True, help="folder of <table>.parquet")
    parser.add_argument("--as-of", help="run time, ISO format")
    parser.add_argument("--first-as-of")
    parser.add_argument("--last-as-of")
    parser.add_argument("--out", help="folder for the tables the job writes")
    parser.add_argument("--log", help="folder kept by transactions_by_day, for runs to read only their days")
    parser.add_argument("--files-dir", help="folder of export files (account=<id>/<file>)")
    parser.add_argument("--save", help="write the job's result here as Parquet")
    parser.add_argument("--days", type=int, help="look-back of a run")
    parser.add_argument("--minimum", type=Decimal, help="smallest lump sum to confirm")
    parser.add_argument("--purchase-types", nargs="+", help="lump-sum transaction types to confirm")
    parser.add_argument("--compat", action="store_true", default=None,
                        help="match the messages of earlier mail runs")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    fn = jobs()[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for name, value in (("as_of", args.as_of), ("first_as_of", args.first_as_of),
                        ("last_as_of", args.last_as_of)):
        if value and name in params:
            kwargs[name] = datetime.fromisoformat(value)
    if args.out and "out" in params:
        kwargs["out"] = args.out
    if args.log and "log" in params:
        kwargs["log"] = args.log
    if args.files_dir and "files_dir" in params:
        kwargs["files_dir"] = args.files_dir
    for name in ("days", "minimum", "purchase_types", "compat"):
        if getattr(args, name) is not None:
            if name not in params and "settings" not in params:
                parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
            kwargs[name] = getattr(args, name)
    spark = build_session(args.master)
    result = fn(spark, args.root, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
