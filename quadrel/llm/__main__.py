"""Command-line interface for the corpus queries: `python -m quadrel.llm QUERY DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from quadrel.llm import queries
from quadrel.scaling import save
from quadrel.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_identification,
        queries.toxicity_scores,
        queries.license_scan,
        queries.exact_dedup,
        queries.simhash_near_dedup,
        queries.substring_dedup,
        queries.benchmark_decontamination,
        queries.chat_formatting,
        queries.cost_balanced_packing,
        queries.jump_sharding,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's whole result to a new Parquet folder and show its first rows."""
    parser = argparse.ArgumentParser(prog="quadrel.llm", description=main.__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores; leave out under spark-submit",
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    save(
        QUERIES[args.query](build_session(args.cores), args.data_dir), args.output
    ).show()


if __name__ == "__main__":
    main()
