"""CLI for scheduled jobs. Run `python -m starforge --help`, or pass this file to spark-submit."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from starforge.plans.backfill import backfill
from starforge.plans.extract import ExtractSettings
from starforge.plans.refresh import refresh
from starforge.plans.retry import retry_quarantined
from starforge.runtime.jdbc import Database
from starforge.runtime.session import build_session
from starforge.sources.database import ShopDatabase
from starforge.sources.polled import PolledSource
from starforge.sources.tables import CART_ITEMS, REVIEWS
from starforge.streaming.assembly import (
    RECEIVED_TABLES,
    RECORD_OUTCOMES,
    start_order_assembly,
)
from starforge.streaming.feed import Feed
from starforge.warehouse.compaction import compact, recluster
from starforge.warehouse.constraints import audit
from starforge.warehouse.runs import CRON, MANUAL
from starforge.warehouse.schema import CONTROL_TABLES, STAR_TABLES
from starforge.warehouse.serving import publish
from starforge.warehouse.store import Warehouse

_TABLES = {table.name: table for table in STAR_TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    return options.job(Warehouse(build_session(), options.warehouse), options) or 0


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load changes since the last run, or run a full load if the warehouse is empty."""
    if options.source.startswith("jdbc:"):
        source = ShopDatabase(
            _build_database(warehouse.spark, options.source, options.jdbc_properties)
        )
    else:
        source = PolledSource(warehouse.spark, options.source, options.as_of)
    settings = ExtractSettings(
        timedelta(minutes=options.lookback_minutes), options.batch_size
    )
    refresh(source, warehouse, options.run_date, options.trigger, settings)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load or repair tables from the full polled history."""
    tables = [_TABLES[name] for name in options.tables]
    backfill(PolledSource(warehouse.spark, options.source), warehouse, tables)


def _retry(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load quarantined records whose parent records have since arrived."""
    retry_quarantined(
        PolledSource(warehouse.spark, options.source), warehouse, options.run_date
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stream incoming files into the fact tables; the dimensions must already be loaded."""
    feed = Feed(warehouse.spark, options.source, options.interval)
    source = PolledSource(warehouse.spark, options.source)
    start_order_assembly(
        feed, warehouse, source, [REVIEWS, CART_ITEMS]
    ).awaitTermination()


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Sync the warehouse to a SQL database in a single transaction."""
    publish(
        warehouse.snapshot(),
        _build_database(warehouse.spark, options.url, options.jdbc_properties),
    )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the small parts that accumulate in each table across runs."""
    tables = [*STAR_TABLES, *CONTROL_TABLES, *RECEIVED_TABLES.values(), RECORD_OUTCOMES]
    compact(warehouse, tables, options.min_parts)


def _recluster(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Recluster tables after an initial load or large backfill so merges can skip files."""
    recluster(warehouse, {_TABLES[name] for name in options.tables})


def _audit(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Check every constraint over all stored rows; print and fail on violations."""
    failed_checks = audit(warehouse.snapshot()).filter("violations > 0").collect()
    for row in failed_checks:
        print(*row)
    return 1 if failed_checks else 0


def _build_database(
    spark: SparkSession, url: str, properties_file: Path | None
) -> Database:
    lines = properties_file.read_text().splitlines() if properties_file else []
    return Database(
        spark, url, dict(line.split("=", 1) for line in lines if "=" in line)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starforge")
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for job in (
        _refresh,
        _backfill,
        _retry,
        _stream,
        _publish,
        _compact,
        _recluster,
        _audit,
    ):
        parsers[job] = subparsers.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        parsers[job].add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
        parsers[job].set_defaults(job=job)
    for job in (_backfill, _retry, _stream):
        parsers[job].add_argument(
            "--source", required=True, help="the folder of polled tables"
        )
    for job in (_refresh, _retry):
        parsers[job].add_argument(
            "--run-date", type=date.fromisoformat, default=date.today()
        )
    for job in (_refresh, _publish):
        parsers[job].add_argument(
            "--jdbc-properties", type=Path, help="a file of name=value lines"
        )
    for job in (_backfill, _recluster):
        parsers[job].add_argument(
            "--tables", nargs="+", choices=_TABLES, default=list(_TABLES)
        )

    add_arg = parsers[_refresh].add_argument
    add_arg(
        "--source", required=True, help="the folder of polled tables, or a JDBC URL"
    )
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        help="ignore rows polled after this moment",
    )
    add_arg("--trigger", choices=(CRON, MANUAL), default=CRON)
    add_arg(
        "--batch-size", type=int, help="the most new ids to take per transaction table"
    )
    add_arg(
        "--lookback-minutes",
        type=float,
        default=ExtractSettings.lookback / timedelta(minutes=1),
    )

    parsers[_stream].add_argument(
        "--interval", help="such as '1 minute'; by default, catch up once"
    )
    parsers[_publish].add_argument("--url", required=True, help="the target's JDBC URL")
    parsers[_compact].add_argument("--min-parts", type=int, default=60)
    return parser


if __name__ == "__main__":
    raise SystemExit(main())
