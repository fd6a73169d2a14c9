"""Run one corpus job on a data folder and save its report as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.llm import queries
from starmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_resampling,
        queries.personal_data,
        queries.repeated_passages,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.bpe_round_trip,
        queries.token_counts,
        queries.toxicity_scores,
        queries.benchmark_leaks,
        queries.languages,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m starmart.llm",
        description=__doc__,
        epilog="\n".join(f"  {name:20}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the report")
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(args.job), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
