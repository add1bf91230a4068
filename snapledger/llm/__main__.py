"""Run a corpus job on the tables in a directory and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from snapledger.llm import jobs
from snapledger.session import build_session

JOBS = (
    jobs.benchmark_contamination,
    jobs.dropout_tokens,
    jobs.embedding_groups,
    jobs.languages,
    jobs.personal_data,
    jobs.quality_likeness,
    jobs.simhash_groups,
    jobs.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m snapledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="the folder of the corpus tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"snapledger {args.job.__name__}")
    args.job(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
