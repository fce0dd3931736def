"""Run a ready-made query over a data folder. Without a name, list them all."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bomlens.cli import EXIT_BAD_INPUT, Parser
from bomlens.errors import InputError
from bomlens.queries.registry import all_queries
from bomlens.session import get_session, get_local_session
from bomlens.sources.filesystem import require_disjoint_paths
from bomlens.sources.sinks import FORMATS, ReportFolder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the query CLI. Return 0 on success, or print the input error to stderr and return EXIT_BAD_INPUT."""
    queries = all_queries()
    parser = Parser(prog="python -m bomlens.queries", description=__doc__)
    parser.add_argument(
        "name", nargs="?", choices=queries, metavar="NAME", help="the query to run"
    )
    parser.add_argument(
        "--data", default=".", metavar="FOLDER", help="the folder with the input tables"
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result here instead of showing its start",
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        default=FORMATS[0],
        help="format of the written result",
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with Spark settings that suit it",
    )
    try:
        args = parser.parse_args(argv)
        if args.name is None:
            print(
                "\n".join(
                    f"{name:30}{query.__doc__}" for name, query in queries.items()
                )
            )
            return 0
        spark = spark or (get_local_session() if args.local else get_session())
        if args.output:
            require_disjoint_paths(spark, args.output, [args.data])
        result = queries[args.name](spark, args.data)
        if args.output:
            ReportFolder(spark, args.output, args.format).write(args.name, result)
        else:
            result.show(truncate=40)
    except InputError as error:
        print(f"bomlens: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    return 0


if __name__ == "__main__":
    sys.exit(main())
