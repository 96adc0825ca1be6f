"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A store is a folder.  Every committed batch adds signed rows to its ledger (one document's
tokens, +1 when they come, -1 when they go) and one small table of differences to its totals,
so no document is ever counted again because others changed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.tokens import VOCABULARY, token_ids
from ordermart.operators.sizing import broadcast_if_small
from ordermart.session import ship_package

GROUP = ("source", "lang", "tokenizer")


def _committed(spark: SparkSession, store: str) -> list[str]:
    """Folders of the ledger whose batch also reached the totals."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/totals/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def count_tokens(docs: DataFrame, text: str = "text", vocabulary: str = VOCABULARY) -> DataFrame:
    """``docs`` with ``tokens`` in the place of ``text``: the whole text's count, 0 for null."""
    ship_package(docs.sparkSession)
    rest = docs.drop(text, "tokens")
    width = len(rest.columns)
    fields = T.StructType([*rest.schema.fields, T.StructField("tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [len(token_ids(value.as_py(), vocabulary)) for value in batch.column(width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(tokens, pa.int64())], names=fields.names)

    return docs.select(*rest.columns, text).mapInArrow(count, fields)


def commit_batch(store: str, batch: str, changes: DataFrame, vocabulary: str = VOCABULARY) -> bool:
    """Apply ``changes`` once; committing the same ``batch`` again changes nothing (and returns False).

    ``changes`` holds change (``insert``, ``revise`` or ``delete``), doc_id, text, source and
    lang.  An insert adds its row; a revision takes the place of all that its doc_id had; a
    delete only removes that.  Several revisions of one id in a batch all count, as repeated
    inserts do.  A null doc_id can be inserted but not found again.
    """
    spark = changes.sparkSession
    folder = f"batch={batch}"
    before = _committed(spark, store)
    if folder in before:
        return False
    came = changes.filter("change <> 'delete'").select("doc_id", "source", "lang", "text")
    signed = count_tokens(came, vocabulary=vocabulary).select(
        "doc_id", "source", "lang", F.lit(vocabulary).alias("tokenizer"), "tokens", F.lit(1).alias("sign")
    )
    if before:
        gone = changes.filter("change <> 'insert' AND doc_id IS NOT NULL").select("doc_id").distinct()
        ledger = spark.read.schema(signed.schema).parquet(*(f"{store}/ledger/{name}" for name in before))
        held = ledger.join(broadcast_if_small(gone), "doc_id", "left_semi").groupBy("doc_id", *GROUP, "tokens")
        held = held.agg((-F.sum("sign")).cast("int").alias("sign")).filter("sign <> 0")
        signed = signed.unionByName(held)
    # The totals are written last: without them the batch has not happened.
    signed.write.mode("overwrite").parquet(f"{store}/ledger/{folder}")
    written = spark.read.schema(signed.schema).parquet(f"{store}/ledger/{folder}").groupBy(*GROUP)
    totals = written.agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    totals.coalesce(1).write.mode("overwrite").parquet(f"{store}/totals/{folder}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """documents and tokens of every source, lang and tokenizer that has documents left."""
    fields = "source string, lang string, tokenizer string, documents long, tokens long"
    batches = _committed(spark, store)
    if not batches:
        return spark.createDataFrame([], fields)
    totals = spark.read.schema(fields).parquet(*(f"{store}/totals/{name}" for name in batches)).groupBy(*GROUP)
    return totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0")
