"""Run one report on a corpus: ``python -m sporeprint.llm <report> --data TABLES --save PATH``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sporeprint.llm import queries
from sporeprint.session import build_session

REPORTS = (
    queries.identify_languages,
    queries.filter_urls,
    queries.check_quality_rules,
    queries.score_quality,
    queries.scan_secrets,
    queries.find_near_duplicates,
    queries.dedup_substrings,
    queries.mix_sources,
    queries.bpe_round_trip,
    queries.audit_conversations,
    queries.find_periodic_runs,
    queries.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="sporeprint.llm", description="Run one report on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="<report>")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0].replace("``", "")
        )
        subparser.add_argument(
            "--data",
            metavar="DIR",
            required=True,
            help="folder that holds the input tables",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            required=True,
            help="new folder for the result, as Parquet",
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
