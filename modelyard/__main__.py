"""CLI for the built-in jobs: ``python -m modelyard list`` or ``python -m modelyard run JOB DATA_DIR [OUTPUT_DIR]``."""

import argparse
from collections.abc import Sequence

from modelyard.jobs.catalog import discover_jobs, accepts_output_dir
from modelyard.plans.folders import Folder
from modelyard.plans.workspace import scratch_tables
from modelyard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run one of the ready-made jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what each does")
    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "output_dir",
        nargs="?",
        help="where to keep the job's models and reports, and its table 'result'",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return

    spark, job = build_session(), jobs[args.job]
    with scratch_tables(spark):
        result_df = job(
            spark,
            args.data_dir,
            *([args.output_dir] if accepts_output_dir(job) else []),
        )
        if args.output_dir:
            result_df = Folder(spark, args.output_dir).write_table("result", result_df)
        result_df.show()


if __name__ == "__main__":
    main()
