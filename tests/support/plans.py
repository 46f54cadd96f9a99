"""Helpers for capturing the physical plans of table writes."""

from pyspark.sql import DataFrame, DataFrameWriter

from starforge.warehouse.store import Run
from starforge.warehouse.table import Table


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch) -> dict[Table, str]:
    """Patch `Run.write` to record the physical plan of each table's latest write."""
    plans, original_write = {}, Run.write

    def write_spy(run, table, changes, **kwargs):
        plans[table] = plan_of(changes)
        return original_write(run, table, changes, **kwargs)

    monkeypatch.setattr(Run, "write", write_spy)
    return plans


def capture_written_dataframes(monkeypatch) -> list[DataFrame]:
    """Patch the Parquet writer to record each DataFrame written, including intermediate results."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return written_dfs
