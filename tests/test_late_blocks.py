"""Blocks and late readings of a stream against plain Python, for several divisions into micro-batches."""

import collections
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from smogwatch.session import read_table
from smogwatch.streaming import common, late_blocks


def expected(rows, size=60):
    """(station, block) -> (first_at, last_at, min_pm25, n_late), and ids of late readings."""
    newest, kept, pending = {}, collections.defaultdict(list), collections.Counter()
    blocks, late = {}, []
    for r in sorted(rows, key=lambda r: r["id"]):
        s = r["station_id"]
        if s in newest and r["measured_at"] < newest[s]:
            late.append(r["id"])
            pending[s] += 1
            continue
        newest[s] = r["measured_at"]
        kept[s].append(r)
        if len(kept[s]) % size == 0:
            block = kept[s][-size:]
            low = min((b["pm25"] for b in block if b["pm25"] is not None and not math.isnan(b["pm25"])), default=None)
            blocks[s, len(kept[s]) // size - 1] = (block[0]["measured_at"], block[-1]["measured_at"], low, pending.pop(s, 0))
    return blocks, sorted(late)


@pytest.mark.parametrize("shares", [(1.0,), (0.2, 0.21, 0.7, 1.0)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_equals_plain_python(spark, request, which, shares):
    readings = read_table(spark, request.getfixturevalue(which), "readings")
    folder, top = tempfile.mkdtemp(prefix="run-", dir="/tmp"), readings.agg(F.max("id")).first()[0]
    for low, high in zip((-1.0, *shares), shares):
        readings.where((F.col("id") > low * top) & (F.col("id") <= high * top)).write.mode("append").parquet(f"{folder}/landing")
        late_blocks.stream_block_metrics_late(common.read_landing(spark, f"{folder}/landing", readings.schema, None), folder)
    blocks, late = expected(readings.collect())
    got = late_blocks.emitted_blocks(spark, folder).collect()
    assert {(r.station_id, r.block_no): (r.first_at, r.last_at, r.min_pm25, r.n_late) for r in got} == blocks
    assert len(got) == len(blocks) > 0
    assert sorted(r.id for r in late_blocks.late_readings(spark, folder).select("id").collect()) == late
