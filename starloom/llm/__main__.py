"""Run one corpus job over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm.queries import JOBS
from starloom.runtime import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="starloom.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("input", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless the cluster's settings name it"
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](spark or build_session(args.master), args.input)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
