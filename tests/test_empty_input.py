"""Every job finishes cleanly on empty tables; the backfill range check fails the run."""

import glob
import inspect
import os
import tempfile

import pytest

from smogwatch import jobs

RANGE_CHECKED = {"range_availability", "backfill_models"}
# Jobs that report on empty tables too: an asset, a route or a default each.
ROWS = {"quality_snapshot": 4, "flow_counts": 5, "seed_thresholds": 6}


@pytest.fixture(scope="module")
def empty_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        df = spark.read.parquet(path)
        df.limit(0).write.parquet(os.path.join(out, os.path.basename(path)))
    return out


def _job_names():
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


@pytest.mark.parametrize("name", _job_names())
def test_job_on_empty_tables(spark, empty_tables, name):
    fn = getattr(jobs, name)
    if name in RANGE_CHECKED:
        with pytest.raises(ValueError):
            fn(spark, empty_tables).count()
        return
    assert fn(spark, empty_tables).count() == ROWS.get(name, 0)
