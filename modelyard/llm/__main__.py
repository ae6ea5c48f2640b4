"""Run a corpus job: ``python -m modelyard.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
from collections.abc import Sequence

from modelyard.jobs.catalog import accepts_output_dir
from modelyard.llm import jobs
from modelyard.plans.folders import Folder
from modelyard.plans.workspace import scratch_tables
from modelyard.session import build_session

JOBS = (
    jobs.filtered_captures,
    jobs.quality_report,
    jobs.deduplicated_lines,
    jobs.near_duplicates,
    jobs.secret_report,
    jobs.predicted_languages,
    jobs.token_digests,
    jobs.packed_pieces,
    jobs.training_shards,
    jobs.nearest_embeddings,
    jobs.periodic_runs,
    jobs.duplicate_embeddings,
    jobs.audited_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="modelyard.llm",
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}"
            for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "output_dir", help="where to keep the job's files and its table 'result'"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    job = jobs_by_name[args.job]
    with scratch_tables(spark):
        result = job(
            spark,
            args.data_dir,
            *([args.output_dir] if accepts_output_dir(job) else []),
        )
        Folder(spark, args.output_dir).write_table("result", result).show()


if __name__ == "__main__":
    main()
