"""Run one job from the command line and show or store its result.

    python -m lakeledger full_refresh_run /data/landing
    python -m lakeledger revenue_by_segment /data/landing --output /data/reports/revenue_by_segment
"""

from __future__ import annotations

import argparse

from lakeledger import jobs
from lakeledger.plans.pipeline import lakehouse
from lakeledger.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. full_refresh_run or revenue_by_segment")
    parser.add_argument("source_dir", help="folder holding landed_records, label_map, country_currency, usd_rates")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    spark = build_session()
    result = job(spark, args.source_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    if args.job == "full_refresh_run" and not lakehouse(spark, args.source_dir).silver_gate:
        raise SystemExit("silver checks failed: gold was not built")


if __name__ == "__main__":
    main()
