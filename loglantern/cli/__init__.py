"""Command-line interface with one subcommand per job, all sharing a warehouse directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglantern.cli.arguments import build_parser
from loglantern.session import start_session
from loglantern.sources.scratch import temporary_stages
from loglantern.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result. Streaming queries block until they terminate."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session(
        f"loglantern {args.command}"
    )
    with temporary_stages():
        result = args.run(Warehouse(spark, args.warehouse), args)
        if isinstance(result, DataFrame):
            result.show(args.show, truncate=False)
        elif isinstance(result, StreamingQuery):
            result.awaitTermination()
