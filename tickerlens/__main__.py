"""Command line: ``python -m tickerlens JOB DATA_DIR OUT_DIR [--master URL]``."""

from __future__ import annotations

import argparse

from tickerlens.plans.runs import RUNS
from tickerlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlens", description=__doc__)
    parser.add_argument("job", choices=sorted(RUNS))
    parser.add_argument("data_dir", help="folder with the market tables as Parquet; for import, with the raw CSV and text files")
    parser.add_argument("out_dir", help="folder for the job's outputs")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="partitions of each shuffle; about shuffled bytes / 128 MB")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    RUNS[args.job](spark, args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
