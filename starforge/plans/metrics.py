"""Row counts and timings per run, stage and table."""

from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.dedup import DEDUP_RULE
from starforge.operators.merge import INSERTED, REJECTED, UNCHANGED, UPDATED
from starforge.operators.validation import RULE
from starforge.runtime.frames import ddl, literal_rows
from starforge.warehouse.schema import DATE_NOT_IN_DIM, ORPHAN_KEY, TABLE_METRICS
from starforge.warehouse.table import Table

EXTRACT = "Extract"
TRANSFORM = "Transform"
LOAD = "Load"


@dataclass(frozen=True)
class Metric:
    """Metrics for one step. `rows_in` always equals `rows_out` plus `rows_rejected`.

    For a load, `rows_out` includes unchanged rows as well as inserted and updated ones. A table's
    Transform and Load run as one Spark job, so both report the same duration.
    """

    stage: str
    table_name: str
    rows_in: int = 0
    rows_out: int = 0
    rows_rejected: int = 0
    rows_inserted: int | None = None
    rows_updated: int | None = None
    rows_stored: int | None = None
    duration_sec: float = 0.0

    @property
    def rows_per_sec(self) -> float | None:
        """Input rows per second, or None for a skipped step (zero duration)."""
        return round(self.rows_in / self.duration_sec, 2) if self.duration_sec else None


def metric_count_exprs(table: Table, is_side_effect: str) -> dict[str, str]:
    """Return SQL predicates for the counts `table_metrics` needs beyond the merge action counts."""
    is_load_reject = f"{RULE} IN ('{ORPHAN_KEY}', '{DATE_NOT_IN_DIM}', '{DEDUP_RULE}')"
    return {
        "rejected_at_load": is_load_reject if table.origin else "false",
        "side_effects": is_side_effect,
    }


def table_metrics(
    table: Table, counts: Mapping[str, int], rows_stored: int, duration_sec: float
) -> list[Metric]:
    """Build a Load metric from one write's counts, plus a Transform metric if it cleaned rows."""
    inserted = counts[INSERTED]
    updated = counts[UPDATED]
    load_rejects = counts["rejected_at_load"]
    loaded = inserted + updated + counts[UNCHANGED] - counts["side_effects"]
    valid = loaded + load_rejects
    invalid = counts[REJECTED] - load_rejects
    write_counts = (inserted, updated, rows_stored)
    load_metric = Metric(
        LOAD, table.name, valid, loaded, load_rejects, *write_counts, duration_sec
    )
    if not table.origin:
        return [load_metric]
    step = table.origin.step
    return [
        Metric(
            TRANSFORM, step, valid + invalid, valid, invalid, duration_sec=duration_sec
        ),
        load_metric,
    ]


def metrics_frame(
    spark: SparkSession, run_id: int, metrics: Iterable[Metric]
) -> DataFrame:
    """Convert metrics to a DataFrame with the metrics log schema."""
    rows = [(run_id, *astuple(metric), metric.rows_per_sec) for metric in metrics]
    return literal_rows(spark, rows, ddl(TABLE_METRICS.columns)).coalesce(1)


def stage_totals(metrics_log: DataFrame) -> DataFrame:
    """Sum the row counts per run and stage. Durations are not summed because steps overlap."""
    return metrics_log.groupBy("run_id", "stage").agg(
        F.expr("count(*) AS steps"),
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("rows_in", "rows_out", "rows_rejected")
        ),
    )
