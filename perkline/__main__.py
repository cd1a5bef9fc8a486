"""Command line.

``python -m perkline refresh --input DIR --output DIR [--csv] [--no-mask] [--as-of DATE] [--no-block]``
runs the full refresh from the raw tables in ``--input`` into ``--output`` and prints each
target's status. With ``--csv`` the raw tables are CSV files.

``python -m perkline load --input DIR --output DIR [--csv] [--no-mask] [--as-of DATE]`` also
applies the delivered files in ``feed_lines``, each of them once, and prints what became of
the transactions.

``python -m perkline query NAME --input DIR`` prints the rows of one named query.
"""

from __future__ import annotations

import argparse

from perkline import jobs
from perkline.plans.delivery_load import load_deliveries, loaded_outcomes
from perkline.plans.refresh import run_refresh
from perkline.schemas import DEFAULT_AS_OF
from perkline.session import build_session, use_utc
from perkline.sources.tables import RawTables, read_feed_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="perkline")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="full refresh from raw tables to marts")
    load = sub.add_parser("load", help="apply delivered files and rebuild the marts")
    for command in (refresh, load):
        command.add_argument("--input", required=True)
        command.add_argument("--output", required=True)
        command.add_argument("--csv", action="store_true")
        command.add_argument("--no-mask", action="store_true")
        command.add_argument("--as-of", default=DEFAULT_AS_OF)
    refresh.add_argument("--no-block", action="store_true")
    query = sub.add_parser("query", help="print one named query")
    query.add_argument("name")
    query.add_argument("--input", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    use_utc(spark)
    if args.command == "query":
        getattr(jobs, args.name)(spark, args.input).show(truncate=False)
        return
    raw = (RawTables.read_csv if args.csv else RawTables.read)(spark, args.input)
    if args.command == "refresh":
        status = run_refresh(
            spark,
            raw,
            args.output,
            mask=not args.no_mask,
            as_of=args.as_of,
            block=not args.no_block,
        )
        status.show(truncate=False)
    else:
        lines = read_feed_lines(spark, args.input)
        store = load_deliveries(spark, raw, lines, args.output, mask=not args.no_mask, as_of=args.as_of)
        loaded_outcomes(store).groupBy("outcome", "rejection_reason").count().show(truncate=False)


if __name__ == "__main__":
    main()
