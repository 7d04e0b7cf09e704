"""The options of each command."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from loglantern.cli import commands
from loglantern.cli.reports import REPORTS
from loglantern.functions.clock import floor_time, parse_duration
from loglantern.operators.forest import DEFAULT_FOREST_PARAMETERS
from loglantern.operators.incidents import DEFAULT_POLICY
from loglantern.operators.slicing import DEFAULT_SLICING
from loglantern.plans.detection import ALERT_INTERVALS
from loglantern.settings import DEFAULTS


def assignment(text: str) -> tuple[str, str]:
    """Read ``NAME=VALUE``."""
    name, value = text.split("=", 1)
    return name, value


def setting(text: str) -> tuple[str, object]:
    """Read an assignment to a field of ``Settings``."""
    name, value = assignment(text)
    if name not in vars(DEFAULTS):
        raise ArgumentTypeError(f"{name!r} is not one of {', '.join(vars(DEFAULTS))}")
    kind = type(getattr(DEFAULTS, name))
    return name, parse_duration(value) if kind is timedelta else kind(value)


def build_parser() -> ArgumentParser:
    """The parser of the whole command line. ``run`` holds the chosen function of ``commands``."""
    parser = ArgumentParser(
        "loglantern",
        description="Application-log analytics on Spark.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--warehouse", required=True, metavar="FOLDER", help="where all tables are kept"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    _add_repeatable_argument(
        parser,
        "--set",
        "NAME=VALUE",
        "a service name or detector limit, such as z_threshold=2",
        setting,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in option_groups:
            add_options(sub)
        return sub

    sub = command(commands.setup)
    sub.add_argument("--load", metavar="PARQUET", help="typed log rows to append")
    sub.add_argument(
        "--load-id", help="a name for this load; repeating it then adds nothing"
    )
    sub.add_argument(
        "--dry-run", action="store_true", help="check the rows and write nothing"
    )

    sub = command(commands.ingest, _exports, _streaming)
    sub.add_argument(
        "--full-refresh", action="store_true", help="rebuild the tables from all files"
    )
    sub.add_argument(
        "--require-time",
        action="store_true",
        help="quarantine lines without a time of their own",
    )
    _add_repeatable_argument(
        sub,
        "--expect",
        "NAME=SQL",
        "a further quality rule, whose failures are counted",
    )
    _add_repeatable_argument(
        sub,
        "--require",
        "NAME=SQL",
        "a further quality rule, whose failures are counted and dropped",
    )

    command(commands.merge, _exports, _streaming)

    sub = command(commands.compact)
    sub.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="the log dates to compact (default: all)",
    )
    command(commands.purge).add_argument(
        "condition", help="a SQL condition on log rows"
    )
    command(commands.superseded)

    sub = command(commands.detect, _instant)
    sub.add_argument(
        "--from-bins",
        action="store_true",
        help="read the bins that watch-signals keeps, not the logs",
    )
    command(commands.alerts, _instant, _rules)
    sub = command(commands.alert_schedule, _schedule, _rules)
    _add_repeatable_argument(
        sub,
        "--interval",
        "RULE=LENGTH",
        "how often a rule is due, such as '30 minutes'",
    )
    command(commands.dashboard, _instant, _output)

    sub = command(commands.incident, _instant, _policy, _dry_run)
    sub.add_argument(
        "--exports",
        metavar="FOLDER",
        help="first load the new export files of this folder",
    )
    command(commands.incident_schedule, _schedule, _policy, _dry_run)
    command(commands.inbox, _inbox, _instant, _policy)

    sub = command(commands.monitor)
    sub.add_argument(
        "--granularities",
        nargs="+",
        default=DEFAULT_SLICING.granularities,
        help="such as '1 hour'",
    )
    sub.add_argument(
        "--slices",
        nargs="*",
        default=DEFAULT_SLICING.slices,
        help="columns or SQL expressions",
    )
    _add_repeatable_argument(
        sub, "--metric", "NAME=SQL", "a custom metric, as a SQL aggregate"
    )
    sub.add_argument(
        "--baseline", metavar="PARQUET", help="logs of a calm period to compare with"
    )
    sub.add_argument(
        "--baseline-metrics",
        nargs="+",
        default=(),
        help="the custom metrics to compare with those",
    )
    sub.add_argument(
        "--incremental",
        action="store_true",
        help="recompute only the windows that new rows touch",
    )
    sub.add_argument(
        "--columns",
        action="store_true",
        help="also profile each column, and test it for drift",
    )

    sub = command(commands.model, _instant)
    sub.add_argument("--trees", type=int, default=DEFAULT_FOREST_PARAMETERS.tree_count)
    sub.add_argument(
        "--contamination", type=float, default=DEFAULT_FOREST_PARAMETERS.contamination
    )
    sub.add_argument("--seed", type=int, default=DEFAULT_FOREST_PARAMETERS.seed)
    sub.add_argument(
        "--reviews",
        metavar="PARQUET",
        help="verdicts on past incidents, to train without outages",
    )
    command(commands.score, _instant)

    sub = command(commands.watch, _streaming, _output)
    sub.add_argument(
        "table", choices=commands.STREAMING_JOBS, help="the table to keep current"
    )
    command(commands.watch_signals, _schedule, _streaming, _output)
    command(commands.watch_inbox, _inbox, _streaming)

    command(commands.report, _instant).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of %(choices)s"
    )
    command(commands.sql, _instant).add_argument("statement")
    return parser


def _add_repeatable_argument(
    parser: ArgumentParser,
    flag: str,
    form: str,
    purpose: str,
    read: Callable = assignment,
) -> None:
    parser.add_argument(
        flag,
        action="append",
        type=read,
        default=[],
        metavar=form,
        help=f"{purpose}; repeatable",
    )


def _exports(parser: ArgumentParser) -> None:
    parser.add_argument("exports", help="the folder in which JSON-lines files arrive")


def _inbox(parser: ArgumentParser) -> None:
    parser.add_argument(
        "inbox", help="Parquet files of signals that other systems reported"
    )


def _streaming(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute' (default: run once)",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="work off a backlog in steps of this size",
    )


def _instant(parser: ArgumentParser) -> None:
    purpose = "an ISO time, in UTC unless it has an offset (default: the last multiple of five minutes)"
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=floor_time(datetime.now(UTC)),
        help=purpose,
    )


def _schedule(parser: ArgumentParser) -> None:
    parser.add_argument("start", type=datetime.fromisoformat, help="the first tick")
    parser.add_argument("end", type=datetime.fromisoformat, help="the last tick")


def _rules(parser: ArgumentParser) -> None:
    rules = list(ALERT_INTERVALS)
    parser.add_argument(
        "--rules",
        nargs="+",
        choices=rules,
        default=rules,
        metavar="RULE",
        help="some of %(choices)s",
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where to store the results (default: the warehouse)",
    )


def _dry_run(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dry-run", action="store_true", help="record each run, but file nothing"
    )


def _policy(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--score-threshold", type=float, default=DEFAULT_POLICY.score_threshold
    )
    repos = parser.add_mutually_exclusive_group()
    _add_repeatable_argument(
        repos, "--repo", "SERVICE=REPO", "where a service's incidents are filed"
    )
    repos.add_argument(
        "--repos",
        metavar="PARQUET",
        help="the same, as a table of entry_id, service and repo",
    )
    parser.add_argument(
        "--fallback-repo", metavar="REPO", help="for services that have none"
    )
    parser.add_argument(
        "--no-handoff",
        action="store_true",
        help="hand nothing to automatic remediation",
    )
    parser.add_argument(
        "--diagnose",
        action="store_true",
        help="add the analysis that fits the signal's type",
    )
