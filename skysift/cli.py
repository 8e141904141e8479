"""Command-line interface. Credentials and other arguments can also be read from ``@FILE``."""

import argparse
import dataclasses
import importlib
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import skysift
from skysift import models, operators, plans, reports, sources, streaming
from skysift.config import DATABASE, RULES, TELEMETRY_TOPIC, Rules
from skysift.plans.dashboard import publish_dashboard
from skysift.plans.lakehouse import (
    compact_live_tables,
    feed_dashboard,
    rebuild_from_bronze,
)
from skysift.plans.upkeep import repair_live_gold
from skysift.session import build_session
from skysift.sources.feeds import BROKER, CSV_FOLDER, HUB, JSON_FOLDER, Source
from skysift.storage.lake import GOLD_TABLES, Lake
from skysift.streaming.gold import stream_gold
from skysift.streaming.ingest import ingest
from skysift.streaming.job import DRAIN, Pace
from skysift.streaming.progress import poll_batch_reports

Job = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. With ``--every``, block until one of its queries stops or fails."""
    args = _build_parser().parse_args(argv)
    for line in poll_batch_reports(args.command(args) or []):
        print(line, flush=True)


def discover_dataset_jobs() -> dict[str, Job]:
    """Return all ``run_<name>(spark, data_dir)`` telemetry jobs, keyed by ``<name>``."""
    jobs = {}
    for package in (models, operators, plans, reports, sources, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.startswith("run_"):
                    jobs[name.removeprefix("run_")] = member
    return jobs


def _ingest(args: argparse.Namespace) -> list[StreamingQuery]:
    """Stream a feed into bronze, and bronze into silver."""
    return ingest(
        _build_source(args), _build_lake(args), _build_trigger(args), _build_rules(args)
    )


def _gold(args: argparse.Namespace) -> list[StreamingQuery]:
    """Stream silver into the gold tables, and publish the dashboard views over them."""
    lake = _build_lake(args)
    queries = stream_gold(lake, _build_trigger(args), _build_rules(args), args.database)
    publish_dashboard(
        {name: lake.live(name) for name in GOLD_TABLES}, lake, args.database
    )
    return queries


def _dashboard(args: argparse.Namespace) -> list[StreamingQuery]:
    """Stream a feed through bronze, silver and gold, and publish the dashboard views."""
    return feed_dashboard(
        _build_source(args),
        _build_lake(args),
        _build_trigger(args),
        _build_rules(args),
        args.database,
    )


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild silver and gold from bronze, late samples included, and publish the result."""
    rebuild_from_bronze(_build_lake(args), args.kind, _build_rules(args), args.database)


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files written by streaming queries since the last compaction."""
    for name, stats in compact_live_tables(_build_lake(args)).items():
        print(f"{name}: {stats.files_before} files -> {stats.files_after}")


def _repair(args: argparse.Namespace) -> None:
    """Backfill the live window tables with late samples dropped by the streaming queries."""
    repair_live_gold(_build_lake(args), _build_rules(args), args.since)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs and reports that run on a dataset."""
    for name, job in sorted(discover_dataset_jobs().items()):
        print(f"{name:<26}{job.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run one job or report on a dataset."""
    result = discover_dataset_jobs()[args.job](_get_session(), args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(_get_session(), args.lake)


def _build_source(args: argparse.Namespace) -> Source:
    return Source(
        args.kind, args.path, dict(args.option), args.topic, tuple(args.extra_reading)
    )


def _build_trigger(args: argparse.Namespace) -> Pace:
    return DRAIN if args.drain else Pace(args.every, args.complete_until)


def _build_rules(args: argparse.Namespace) -> Rules:
    return dataclasses.replace(RULES, **dict(args.rule))


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _rule(text: str) -> tuple[str, float]:
    (name, value), defaults = _setting(text), dataclasses.asdict(RULES)
    if name not in defaults:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(defaults)}")
    return name, type(defaults[name])(value)


def _epoch_ms(text: str) -> int:
    parsed = datetime.fromisoformat(text)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * 1000)


def _build_parser() -> argparse.ArgumentParser:
    lake, kind, source, trigger, rules, database = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    repeatable = {"action": "append", "default": []}
    lake.add_argument("lake", help="root folder of the tables and checkpoints")
    kinds = ", ".join((CSV_FOLDER, JSON_FOLDER, BROKER, HUB))
    kind.add_argument(
        "--kind", default=CSV_FOLDER, help=f"{kinds}; the first reads CSV files"
    )
    source.add_argument(
        "--path", help="landing folder, or a Parquet recording of a broker or hub"
    )
    source.add_argument("--topic", default=TELEMETRY_TOPIC, help="broker topic")
    source.add_argument(
        "--option", type=_setting, **repeatable, help="NAME=VALUE for Spark's reader"
    )
    source.add_argument(
        "--extra-reading", **repeatable, help="a further reading, such as altitude"
    )
    trigger_group = trigger.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", help="keep running, with a batch every '5 seconds', say"
    )
    trigger_group.add_argument(
        "--complete-until", type=_epoch_ms, help="close windows up to this ISO time"
    )
    trigger_group.add_argument(
        "--drain", action="store_true", help="the feed has ended: close all windows"
    )
    rules.add_argument(
        "--rule", type=_rule, **repeatable, help="NAME=VALUE, such as emi_cap=0.7"
    )
    database.add_argument(
        "--database", default=DATABASE, help="where tables and views are named"
    )

    parser = argparse.ArgumentParser(
        "skysift", description=skysift.__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("ingest", _ingest, lake, kind, source, trigger, rules)
    add_command("gold", _gold, lake, trigger, rules, database)
    add_command("dashboard", _dashboard, lake, kind, source, trigger, rules, database)
    add_command("rebuild", _rebuild, lake, kind, rules, database)
    add_command("compact", _compact, lake)
    repair = add_command("repair", _repair, lake, rules)
    repair.add_argument(
        "--since", type=_epoch_ms, help="look only at windows from this ISO time"
    )
    add_command("jobs", _jobs)
    run = add_command("run", _run)
    run.add_argument(
        "job", choices=discover_dataset_jobs(), metavar="job", help="a name from 'jobs'"
    )
    run.add_argument("data_dir", help="folder with one <table>.parquet per table")
    run.add_argument(
        "--out", help="new folder for the whole result; else its first rows are shown"
    )
    return parser
