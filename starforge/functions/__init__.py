"""Column expressions for data cleaning, built from native Spark functions without UDFs."""

from pyspark.sql import Column

ColumnOrName = Column | str
