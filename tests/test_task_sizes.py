"""Tests that larger inputs increase the task count rather than the task size."""

import pytest
from starforge.runtime.session import (
    overridden,
    shuffle_partitions,
    tune_for_input_size,
)
from starforge.warehouse.schema import REJECTED_ROWS
from tests.support.compare import rows_of

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    "chosen, used", [("1g", "16777216"), ("2MB", "2MB"), ("99", "99")]
)
def test_tuning_only_lowers_partition_size_and_restores_config(spark, chosen, used):
    with overridden(spark, {MAX_PARTITION_BYTES_KEY: chosen}):
        original_conf = spark.conf.getAll
        with tune_for_input_size(spark, 0):
            assert (
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
                shuffle_partitions(spark),
            ) == (used, 8)
        assert spark.conf.getAll == original_conf
