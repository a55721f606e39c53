"""Command-line entry point for ``spark-submit``.

    spark-submit authorlens/plans/cli.py refresh \\
        --commits s3://bucket/raw/repo_commits --languages s3://bucket/raw/repo_languages \\
        --database-dir s3://bucket/segments --mode overwrite

    spark-submit authorlens/plans/cli.py features --data-dir s3://bucket/raw --out s3://bucket/out/features

``refresh`` runs the monthly job (features, 75% author split, segmentation,
leaderboard) and replaces its tables, so a rerun after a stop leaves the
same tables as one clean run. ``features`` writes the author feature table.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from pyspark.sql import SparkSession

from authorlens.operators.features import author_features
from authorlens.plans.ingest import monthly_refresh
from authorlens.session import configure
from authorlens.sources import sinks
from authorlens.sources.tables import COMMITS_SCHEMA, LANGUAGES_SCHEMA, read_commits, read_languages, read_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="authorlens")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="monthly features, split, segmentation and leaderboard")
    refresh.add_argument("--commits", help="commit table (Parquet path)")
    refresh.add_argument("--languages", help="language table (Parquet path)")
    refresh.add_argument("--data-dir", help="folder holding repo_commits.parquet and repo_languages.parquet")
    refresh.add_argument("--database-dir", required=True, help="folder of the output tables")
    refresh.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")
    refresh.add_argument("--seed", type=int, default=42)
    feats = sub.add_parser("features", help="write the author feature table")
    feats.add_argument("--data-dir", required=True)
    feats.add_argument("--out", required=True)
    return parser


def _inputs(spark: SparkSession, args):
    if args.commits and args.languages:
        return read_table(spark, args.commits, COMMITS_SCHEMA), read_table(spark, args.languages, LANGUAGES_SCHEMA)
    if not args.data_dir:
        raise SystemExit("give --commits and --languages, or --data-dir")
    return read_commits(spark, args.data_dir), read_languages(spark, args.data_dir)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"authorlens-{args.command}").getOrCreate())
    if args.command == "refresh":
        commits, languages = _inputs(spark, args)
        board = monthly_refresh(commits, languages, args.database_dir, mode=args.mode, seed=args.seed)
        print(f"leaderboard rows: {board.count()}")
    elif args.command == "features":
        sinks.replace_table(author_features(read_commits(spark, args.data_dir), read_languages(spark, args.data_dir)),
                            args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
