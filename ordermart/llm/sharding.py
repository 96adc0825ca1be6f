"""Put documents into shards of nearly equal bytes by sampled splitters."""

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.materialize import materialize

SHARDS = 24
# What a row takes besides its text.
ROW_BYTES = 8
# Ranges of keys for each shard, and how many keys are drawn for each range.
RANGES, DRAWS = 64, 8
# Rows of one part are numbered in pieces of about so many usual parts.
PIECE = 4
# Leading bits of a key by which its splitters are looked up.
PREFIX_BITS = 12


def _lookup(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - PREFIX_BITS)


def sample_splitters(rows: DataFrame, ranges: int) -> DataFrame:
    """Boundaries of ``ranges`` ranges with about the same bytes each, from a size-weighted sample of keys.

    Columns: prefix and splitters (sorted, of the keys with these leading bits), and below
    (number of splitters under that prefix).  ``rows`` holds key and size.
    """
    total = rows.agg(F.sum("size")).first()[0] or 1
    draws = ranges * DRAWS
    # A row is drawn as often as a grid with a random start hits the bytes it takes.
    chance = F.col("size") * draws / F.lit(float(total))
    uniform = F.pmod(F.xxhash64("key", "tie", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.withColumn("times", F.floor(chance + uniform)).filter("times > 0").groupBy("key").agg(F.sum("times").alias("times"))
    # About ``draws`` rows, whatever the size of the table.
    up_to = F.sum("times").over(Window.orderBy("key"))
    cuts = drawn.withColumn("up_to", up_to).filter(F.floor(F.col("up_to") / DRAWS) > F.floor((F.col("up_to") - F.col("times")) / DRAWS))
    by_prefix = cuts.groupBy(_lookup(F.col("key")).alias("prefix")).agg(F.sort_array(F.collect_list("key")).alias("splitters"))
    prefixes = rows.sparkSession.range(1 << PREFIX_BITS).select(F.col("id").alias("prefix")).join(by_prefix, "prefix", "left")
    prefixes = prefixes.withColumn("splitters", F.coalesce("splitters", F.array().cast("array<bigint>")))
    # Negative keys have the larger unsigned prefixes but come first all the same: any fixed order will do.
    before = Window.orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
    return prefixes.withColumn("below", F.coalesce(F.sum(F.size("splitters")).over(before), F.lit(0)))


def _deal(units: list[tuple[int, int, int]], shards: int) -> pa.Table:
    """The shard of every (range, part, bytes): the largest first, each to the emptiest shard."""
    loads = [(0, shard) for shard in range(shards)]
    dealt = []
    for range_, part, size in sorted(units, key=lambda unit: (-unit[2], unit)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        dealt.append((range_, part, shard))
    types = {"range": pa.int64(), "part": pa.int64(), "shard": pa.int32()}
    return pa.table({name: pa.array([row[k] for row in dealt], kind) for k, (name, kind) in enumerate(types.items())})


def shard_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per document: key, size, text_crc32, shard and slot (gapless from 0 in its shard).

    Equal texts share a shard, unless they are larger than one; then they are spread by row.
    The shards' sizes (UTF-8 bytes plus ``ROW_BYTES`` a row) differ by less than a hundredth
    of a shard, or by one text with all its copies if that is larger.  Null texts count as
    empty; repeated rows take a slot each.
    """
    content = F.coalesce(text, F.lit(""))
    rows = docs.select(
        F.col(key).alias("id"),
        (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("key"),
        F.monotonically_increasing_id().alias("tie"),
    )
    rows = materialize(rows, "sizes")
    splitters = sample_splitters(rows, shards * RANGES)
    under = F.size(F.filter("splitters", lambda s: s <= F.col("key")))
    rows = rows.join(F.broadcast(splitters), _lookup(F.col("key")) == F.col("prefix"))
    rows = rows.select("id", "size", "text_crc32", "key", "tie", (F.col("below") + under).cast("long").alias("range"))
    rows = materialize(rows, "ranges")
    ranges = materialize(rows.groupBy("range").agg(F.sum("size").alias("bytes")), "range-sizes")

    # Texts larger than a shard, fewer than there are shards, get ranges of their own.
    total = ranges.agg(F.sum("bytes")).first()[0] or 1
    full = ranges.filter(F.col("bytes") * shards > total).select("range")
    huge = rows.join(F.broadcast(full), "range").groupBy("key").agg(F.sum("size").alias("bytes"))
    huge = [row["key"] for row in huge.filter(F.col("bytes") * shards > total).collect()]
    if huge:
        own = F.array_position(F.lit(huge), F.col("key"))
        rows = rows.withColumn("range", F.when(own > 0, -own).otherwise(F.col("range")))
        ranges = rows.groupBy("range").agg(F.sum("size").alias("bytes"))

    # An overfull range is subdivided by text, those of a single huge text by row.
    ranges = ranges.select("range", F.ceil(F.col("bytes") * (shards * RANGES * 2) / total).cast("long").alias("parts"))
    unit = F.when(F.col("range") < 0, F.xxhash64("tie")).otherwise(F.xxhash64("key", F.lit("part")))
    # The copies of one text may be many: they are numbered in pieces, which lie in the same shard.
    piece = F.pmod(F.xxhash64("tie", F.lit("piece")), F.when(F.col("range") < 0, F.lit(1)).otherwise(F.ceil(F.col("parts") / PIECE)))
    rows = rows.join(F.broadcast(ranges), "range")
    rows = rows.select("id", "size", "text_crc32", "tie", "range", F.pmod(unit, F.col("parts")).alias("part"), piece.alias("piece"))

    # A few thousand parts, however many rows there are.
    pieces = rows.groupBy("range", "part", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    pieces = materialize(pieces, "pieces")
    parts = pieces.groupBy("range", "part").agg(F.sum("bytes").alias("bytes")).collect()
    dealt = docs.sparkSession.createDataFrame(_deal([tuple(part) for part in parts], shards))
    earlier = Window.partitionBy("shard").orderBy("range", "part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.join(F.broadcast(dealt), ["range", "part"])
    pieces = pieces.select("range", "part", "piece", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))

    place = F.row_number().over(Window.partitionBy("range", "part", "piece").orderBy("tie")) - 1
    rows = rows.withColumn("place", place).join(F.broadcast(pieces), ["range", "part", "piece"])
    return rows.select(
        F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot")
    )
