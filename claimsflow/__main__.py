"""Run one runner from the command line.

    python -m claimsflow reports.top_states_by_cost /data/claims --show 20
    python -m claimsflow jobs.national_clean_job /data/claims
    python -m claimsflow reports.brand_breakdown /data/claims --output /shared/brands

The runner is ``<module>.<function>`` under ``claimsflow.plans`` (for example
``reports``, ``profiles``, ``pages``, ``job_runners``, ``streams``,
``models``); it takes (spark, data_dir) and returns a DataFrame, which is
shown or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from claimsflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimsflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("runner", help="module.function under claimsflow.plans")
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.runner.rpartition(".")
    if module_name == "jobs":
        module_name = "job_runners"
    runner = getattr(importlib.import_module(f"claimsflow.plans.{module_name}"), function_name)
    spark = build_session("claimsflow", master=args.master)
    result = runner(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
