"""Run a corpus job and write its result: ``python -m riskloom.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from riskloom.llm import jobs
from riskloom.session import build_session

JOBS = (
    jobs.main_texts,
    jobs.language_id,
    jobs.quality_scores,
    jobs.exact_dedup,
    jobs.simhash_dedup,
    jobs.substring_dedup,
    jobs.source_mix,
    jobs.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in jobs_by_name.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "riskloom.llm", epilog=f"jobs:\n{jobs_help}", formatter_class=formatter
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet or pages.parquet",
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
