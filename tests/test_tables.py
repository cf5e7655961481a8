"""Stored tables after a write that was killed, and tables without rows."""

from __future__ import annotations

import os

import pytest

from crashlake.sources.tables import load_table, save_table, table_exists


@pytest.mark.parametrize("with_part", [False, True])
def test_leftovers_of_a_killed_write_are_replaced(spark, scratch, with_part):
    path = f"{scratch}/t"
    os.makedirs(f"{path}/_temporary/0/task_1")
    if with_part:
        with open(f"{path}/_temporary/0/task_1/part-00000.parquet", "wb") as file:
            file.write(b"cut off")
    assert not table_exists(spark, path)
    assert save_table(spark.range(3), path).count() == 3 and table_exists(spark, path)


def test_other_folders_are_not_replaced(spark, scratch):
    with open(f"{scratch}/notes.txt", "w") as file:
        file.write("keep")
    with pytest.raises(ValueError):
        save_table(spark.range(3), scratch)


def test_types_survive_missing_rows_and_years(spark, scratch):
    rows = spark.createDataFrame([("a", None)], "name string, jahr int")
    for name, df in (("empty", rows.where("false")), ("no_year", rows)):
        stored = save_table(df, f"{scratch}/{name}", partition_by=["jahr"])
        assert stored.dtypes == load_table(spark, f"{scratch}/{name}").dtypes == df.dtypes
        assert stored.collect() == df.collect()
