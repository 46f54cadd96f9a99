"""Static dimensions generated without source data: the date dimension and the label dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.dates import date_key
from starforge.runtime.frames import ddl, literal_rows
from starforge.warehouse.schema import DIM_DATE, FIRST_DAY, LAST_DAY
from starforge.warehouse.table import Table


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension: one row per day, with English month and weekday names."""
    return (
        spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
        .selectExpr(f"date_add(DATE '{start_date}', int(id)) AS full_date")
        .withColumn("date_key", date_key("full_date"))
        .selectExpr(
            "date_key",
            "full_date",
            "day(full_date) AS day_of_month",
            "month(full_date) AS month_num",
            "date_format(full_date, 'MMMM') AS month_name",
            "quarter(full_date) AS quarter",
            "year(full_date) AS year",
            "date_format(full_date, 'EEEE') AS weekday_name",
            "weekday(full_date) >= 5 AS is_weekend",
        )
    )


def build_static_dimension(spark: SparkSession, dimension: Table) -> DataFrame:
    """Build all rows of the date dimension or a label dimension."""
    if dimension is DIM_DATE:
        return build_calendar(spark)
    return literal_rows(
        spark, enumerate(dimension.labels, 1), ddl(dimension.columns)
    ).coalesce(1)
