"""Command line: ``python -m haulkpi JOB DATA_DIR [NAME=VALUE ...] [--show N] [--out PATH]``.

Runs one report over the tables in DATA_DIR on the configured Spark master and
prints the first rows, or writes the result as parquet to ``--out``. NAME=VALUE sets a
parameter of the report, such as ``year=2024``, ``k=5`` or ``driver_ids=[7,12]``.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from pyspark.sql import SparkSession

from haulkpi.jobs import JOBS


def _parameter(text: str) -> tuple[str, object]:
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):  # plain text, such as a date
        return name, value


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="haulkpi", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("parameters", nargs="*", type=_parameter, metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    parameters, accepted = dict(args.parameters), list(inspect.signature(JOBS[args.job]).parameters)[2:]
    if unknown := sorted(set(parameters) - set(accepted)):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}; it takes {', '.join(accepted) or 'none'}")
    spark = SparkSession.builder.appName(f"haulkpi-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir, **parameters)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
