"""What stored results leave on disk, and how many rows they hand to Python at once."""

import time
from glob import glob

import pyarrow as pa

from ticklake.llm.components import stored


def shuffle_files(spark) -> set[str]:
    return set(glob(f"{spark.conf.get('spark.local.dir')}/blockmgr-*/*/shuffle_*"))


def left_behind(spark, before: set[str]) -> set[str]:
    """New shuffle files that are still there after a while; Spark deletes files in the background."""
    for _ in range(50):
        if not (new := shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    return new


def test_python_gets_few_rows_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    counts = [r["n"] for r in stored(spark.range(5000).coalesce(1).mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(counts) == 5000 and max(counts) <= 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
