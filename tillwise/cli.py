"""Command-line entry points for the batch jobs.

    python -m tillwise.cli mart-basic-month --part-date 2018-12-31 --input DIR --output PATH
    python -m tillwise.cli mart-currency-month --part-date 2018-12-31 --currency BYN --input DIR --output DIR
    python -m tillwise.cli mart-offers-month --part-date 2018-12-31 --currency BYN --level 3 --input DIR --output DIR
    python -m tillwise.cli mart-month-thirds --part-date 2018-12-31 --input DIR --output PATH [--staging-db DB]
    python -m tillwise.cli mart-month-observed --part-date 2018-12-31 --input DIR --output PATH
    python -m tillwise.cli mart-history --table DB.TABLE --input DIR [--part-date 2018-12-31 --output PATH]
    python -m tillwise.cli backfill --part-date 2018-12-31 --currency BYN --months 2 --input DIR --output DIR
    python -m tillwise.cli refresh-loyalty --part-date 2018-12-31 --currency BYN --level 3 --input DIR --output DIR
    python -m tillwise.cli word-counts --input TEXT_DIR --output PATH
    python -m tillwise.cli bigram-counts --input TEXT_DIR --output PATH [--scope file]

``--input`` is a folder holding purchases, shoppers and articles (Parquet, or CSV with a
header) or, for the text jobs, a folder of ``.txt`` files. Under spark-submit the
session comes from the submit configuration; ``--master`` sets one for local runs.
``mart-history`` stores the mart of all months as a table; with ``--part-date`` it also exports
that month as one CSV file.
"""

from __future__ import annotations

import argparse

from tillwise.config import build_session
from tillwise.plans import mart_jobs, refresh, text_jobs


def _parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="tillwise")
    ap.add_argument("--master", default=None)
    sub = ap.add_subparsers(dest="job", required=True)

    def job(name, *extra):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        for flag, kw in extra:
            p.add_argument(flag, **kw)
        return p

    date = ("--part-date", {"required": True})
    cur = ("--currency", {"default": "BYN"})
    level = ("--level", {"type": int, "default": 3})
    job("mart-basic-month", date)
    job("mart-currency-month", date, cur)
    job("mart-offers-month", date, cur, level)
    job("mart-month-thirds", date, ("--staging-db", {"default": None}))
    job("mart-month-observed", date)
    history = sub.add_parser("mart-history")
    for flag, required in [("--input", True), ("--table", True), ("--part-date", False), ("--output", False)]:
        history.add_argument(flag, required=required)
    job("backfill", date, cur, ("--months", {"type": int, "default": 2}))
    job("refresh-loyalty", date, cur, level)
    job("word-counts")
    job("bigram-counts", ("--scope", {"default": "corpus", "choices": ["corpus", "file"]}))
    return ap


def main(argv=None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "mart-history" and bool(args.part_date) != bool(args.output):
        parser.error("an export needs both --part-date and --output")
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    i, o = args.input, args.output
    if args.job == "mart-basic-month":
        mart_jobs.run_mart_basic_month(spark, args.part_date, i, o)
    elif args.job == "mart-currency-month":
        mart_jobs.run_mart_currency_month(spark, args.part_date, args.currency, i, o)
    elif args.job == "mart-offers-month":
        mart_jobs.run_mart_offers_month(spark, args.part_date, args.currency, args.level, i, o)
    elif args.job == "mart-month-thirds":
        mart_jobs.run_mart_month_thirds(spark, args.part_date, i, o, args.staging_db)
    elif args.job == "mart-month-observed":
        mart_jobs.run_mart_month_observed(spark, args.part_date, i, o)
    elif args.job == "mart-history":
        stored = mart_jobs.mart_history_all_months(spark, i, args.table)
        if o:
            refresh.export_month(stored, args.part_date, o)
    elif args.job == "backfill":
        refresh.run_backfill_missing_months(spark, args.part_date, args.currency, args.months, i, o)
    elif args.job == "refresh-loyalty":
        refresh.run_refresh_loyalty_window(spark, args.part_date, args.currency, args.level, i, o)
    elif args.job == "word-counts":
        text_jobs.run_word_counts(spark, i, o)
    elif args.job == "bigram-counts":
        text_jobs.run_bigram_counts(spark, i, o, args.scope)


if __name__ == "__main__":
    main()
