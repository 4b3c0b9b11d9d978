"""Run a corpus job on a data directory and write its result as Parquet."""

import argparse
import inspect

from matchmill.llm import jobs
from matchmill.session import build_session


def main() -> None:
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job for name, job in functions if job.__module__ == jobs.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m matchmill.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data", required=True, help="folder that holds each table as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    jobs_by_name[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
