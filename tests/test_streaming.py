"""Streaming datasets equal the batch datasets, whatever the batching and restarts."""

from __future__ import annotations

import glob
import os
import time

import pyarrow.parquet as pq

from crashlake.plans import datasets
from crashlake.streaming import aggregates
from tests.rows import raw_rows


def _split(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    # reversed order, so late rows of earlier years arrive after newer ones
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_file_much_older_than_the_newest_is_read_after_a_restart(spark, scratch):
    source = f"{scratch}/in"
    raw_rows(spark, [{"OID_": 1}]).coalesce(1).write.parquet(source)

    def run():
        raw = aggregates.raw_stream(spark, source)
        aggregates.start_accident_counts(raw, f"{scratch}/out", f"{scratch}/cp").awaitTermination()

    run()
    before = set(glob.glob(f"{source}/*.parquet"))
    raw_rows(spark, [{"OID_": 2}]).coalesce(1).write.mode("append").parquet(source)
    (new,) = set(glob.glob(f"{source}/*.parquet")) - before
    month_ago = time.time() - 30 * 86400
    os.utime(new, (month_ago, month_ago))
    run()
    assert aggregates.read_result(spark, f"{scratch}/out").agg({"unfaelle": "sum"}).first()[0] == 2
