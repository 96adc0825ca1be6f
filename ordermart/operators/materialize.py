"""Cut a plan's lineage by writing it once to the shared checkpoint folder.

A written Parquet copy is read back columnar, so later queries scan only the
columns they use, and lost executors never force a recomputation of the plan
behind it.  (``DataFrame.checkpoint`` would compute an uncached plan twice and
store rows, not columns.)
"""

import uuid

from pyspark.sql import DataFrame

from ordermart.session import shared_dir

# Folders written by materialize in this process, by the id of the DataFrame returned.
_MADE: dict[int, str] = {}


def materialize(df: DataFrame, label: str = "work") -> DataFrame:
    spark = df.sparkSession
    path = shared_dir(spark, "materialized", f"{label}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    _MADE[id(stored)] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the folder behind a DataFrame returned by :func:`materialize` in this process.

    Anything else is left alone.
    """
    path = _MADE.pop(id(stored), None)
    if path is None:
        return
    spark = stored.sparkSession
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
