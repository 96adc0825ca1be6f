"""Similarity join of texts on the Jaccard similarity of their word n-gram sets.

Sets that could be similar enough first meet under shared signatures.  Each such group is
then joined exactly in a prefix tree: the sets, ordered by how common their n-grams are in
the group, share the overlaps of their common beginnings, and a subtree is left as soon as
what remains of its sets cannot lift any overlap to the threshold.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.components import components
from ordermart.llm.words import NOT_SPACE, mix, text_slices, word_hashes
from ordermart.operators.materialize import materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.session import ship_package

# N-grams that one task joins; larger groups are joined block against block.
GROUP_GRAMS = 2_000_000
GRAM = 3


@lru_cache
def _common_runs(percent: int) -> tuple[int, int, int]:
    """(size, run, least): what two similar sets surely share.

    With both sets sorted, their d differences cut the o common elements into at most d + 1
    runs, so one run has o / (d + 1) elements or more.  From ``size`` elements on that is
    ``run``; for smaller sets it is ``least``.
    """
    shortest = []
    for b in range(1, 200):
        runs = [b]
        for a in range(-(-percent * b // 100), b + 1):
            o = -(-percent * (a + b) // (100 + percent))
            runs += [-(-o // (a + b - 2 * o + 1))] * (o <= a)
        shortest.append(min(runs))
    large = min(shortest[150:])
    size = max([b for b, run in enumerate(shortest, 1) if run < large], default=0) + 1
    return size, large, min(run for b, run in enumerate(shortest, 1) if b > 100 / (100 - percent) or run < b)


def ngram_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes; a shorter text is one n-gram, an empty one none."""
    hashes, bounds = word_hashes(column, NOT_SPACE)
    grams = hashes.copy()
    for k in range(1, words):
        grams[: len(grams) - k] = mix(grams[: len(grams) - k]) + hashes[k:]
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= words:
            sets.append(np.unique(grams[low : high - words + 1]))
        elif high > low:
            whole = hashes[low : low + 1] + np.uint64(high - low)
            for k in range(low + 1, high):
                whole = mix(whole) + hashes[k : k + 1]
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    return sets


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of short runs of the sorted set, chosen so that similar sets share one at least."""
    size, run, least = _common_runs(percent)
    lengths = {min(GRAM, run)} | ({min(GRAM, least)} if len(grams) < size else set())
    found = []
    for length in lengths:
        n = len(grams) - length + 1
        if n < 1:
            continue
        runs = grams[:n] + np.uint64(length)
        for k in range(1, length):
            runs = mix(runs) + grams[k : k + n]
        runs = mix(runs)
        width = run - length + 1
        if len(grams) >= size and n >= width:
            # The smallest of every few neighbours: any common run holds such a group whole.
            runs = np.min([runs[k : n - width + 1 + k] for k in range(width)], axis=0)
        found.append(runs)
    return np.unique(np.concatenate(found)) if found else grams[:0]


def _digest(grams: np.ndarray) -> bytes:
    return np.array([mix(grams).sum(), mix(~grams).sum()], np.uint64).tobytes()


def _describe(texts: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """key, text_hash, n_grams, digest of the set (null: no words) and its signatures."""
    fields = T.StructType(
        [
            T.StructField("key", texts.schema[key].dataType),
            T.StructField("text_hash", T.LongType()),
            T.StructField("n_grams", T.LongType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("signatures", T.ArrayType(T.LongType())),
        ]
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            sets = ngram_sets(batch.column(2), words)
            digests = [_digest(s) if len(s) else None for s in sets]
            seen, own = set(), []
            for grams, digest in zip(sets, digests):  # copies within a batch add nothing
                own.append(signatures(grams, percent) if digest not in seen else grams[:0])
                seen.add(digest)
            offsets = np.cumsum([0, *map(len, own)])
            values = np.concatenate([*own, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
                ],
                names=fields.names,
            )

    return texts.select(key, F.xxhash64(text), text).mapInArrow(describe, fields)


def _join_trie(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with all sets similar to it, by a walk through the sets' prefix tree."""
    m = len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), size)
    grams, number, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-often, kind="stable")] = np.arange(len(grams))
    ranked = rank[number]
    shared = often[number] > 1  # an n-gram of one set alone adds to no overlap
    by_rank = np.lexsort((owner, ranked))
    posting_owner = owner[by_rank]
    posting_end = np.cumsum(np.sort(often)[::-1])
    posting_start = np.concatenate([[0], posting_end[:-1]])
    bounds = np.concatenate([[0], np.cumsum(size)])
    paths = [np.sort(ranked[a:b][shared[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    order = sorted(range(m), key=lambda i: paths[i].astype(">u4").tobytes())
    length = np.array([len(paths[i]) for i in order])
    own_size = size[order]
    stack = [(0, m, 0, np.zeros(m, np.int64), np.arange(m))]
    while stack:
        low, high, depth, overlap, alive = stack.pop()
        first, last = paths[order[low]], paths[order[high - 1]]
        n = min(len(first), len(last))
        differs = np.flatnonzero(first[depth:n] != last[depth:n])
        end = depth + int(differs[0]) if len(differs) else n
        if end > depth:
            step = first[depth:end]
            count = posting_end[step] - posting_start[step]
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - posting_start[step], count)
            overlap = overlap + np.bincount(posting_owner[at], minlength=m)
        # The most that the rest of any set below can still add, against the least it must reach.
        rest = length[low:high].max() - end
        needed = percent * (size[alive] + own_size[low:high].min())
        alive = alive[(100 + percent) * (overlap[alive] + rest) >= needed]
        if not len(alive) or (len(alive) == 1 and high - low == 1 and alive[0] == order[low]):
            continue
        while low < high and length[low] == end:
            i = order[low]
            o = overlap[alive]
            yield i, alive[(100 + percent) * o >= percent * (size[alive] + size[i])]
            low += 1
        if low < high:
            heads = np.array([paths[order[k]][end] for k in range(low, high)])
            cuts = [0, *(np.flatnonzero(np.diff(heads)) + 1), high - low]
            stack += [(low + a, low + b, end, overlap, alive) for a, b in zip(cuts[:-1], cuts[1:])]


def _link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group that it reaches by links."""
    label = np.arange(len(sets))
    for i, similar in _join_trie(sets, percent):
        roots = np.unique(np.append(label[similar], label[i]))
        if len(roots) > 1:
            label[np.isin(label, roots)] = roots[0]
    return label


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: key, text_hash, n_grams, component_id and component_hash.

    Two documents are linked when their sets of distinct ``words``-grams (words end at ASCII
    white space, A-Z lower-cased) have a Jaccard similarity of ``percent`` / 100 or more.
    ``component_id`` is the smallest key reachable by links, null only where no key there
    is known.  Keys may repeat with different texts, so ``component_hash``, the text hash of
    one document with that key, tells components of one id apart.  Texts without words, null
    ones included, are linked with nothing.  Repeated rows are separate rows of one component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    described = materialize(_describe(docs, key, text, words, percent), "ngrams")
    spread = described.filter("digest IS NOT NULL")

    # Sets that share a signature meet at the smallest of them.
    short = F.xxhash64("digest")
    runs = spread.select(short.alias("id"), F.explode("signatures").alias("signature"))
    runs = runs.withColumn("hub", F.min("id").over(Window.partitionBy("signature").orderBy("id")))
    met = runs.filter("id <> hub").select("id", "hub").distinct()
    met = materialize(met, "candidates")
    members = met.unionByName(met.select(F.col("hub").alias("id"), "hub").distinct())

    # The n-grams of one document for each set that met another.
    one = spread.withColumn("id", short).join(members.select("id").distinct(), "id", "left_semi")
    one = one.groupBy("id", "digest").agg(F.min(F.struct("key", "text_hash", "n_grams")).alias("one")).select("id", "digest", "one.*")
    chosen = materialize(one, "chosen")
    picked = broadcast_if_small(chosen.select("key", "text_hash"))
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    own = own.join(picked, own["key"].eqNullSafe(picked["key"]) & (F.xxhash64(own["text"]) == picked["text_hash"]), "left_semi")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            sets = ngram_sets(batch.column(0), words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["digest", "grams"],
            )

    sets = own.select("text").mapInArrow(gather, "digest binary, grams binary").dropDuplicates(["digest"])

    # A group too large for one task is cut into blocks, and each pair of blocks is joined.
    sized = members.join(chosen.select("id", "digest", "n_grams"), "id")
    blocks = sized.groupBy("hub").agg(F.ceil(F.sum("n_grams") / (GROUP_GRAMS / 2)).alias("blocks"))
    block = F.pmod(F.xxhash64("digest"), "blocks")
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    placed = sized.join(blocks, "hub").withColumn("block", block).withColumn("other", other)
    placed = placed.select("hub", "digest", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def join_group(group: pd.DataFrame) -> pd.DataFrame:
        label = _link([np.frombuffer(g, np.uint64) for g in group["grams"]], percent)
        linked = np.flatnonzero(label != np.arange(len(label)))
        digests = group["digest"].to_numpy()
        return pd.DataFrame({"a": digests[linked], "b": digests[label[linked]]})

    links = placed.join(sets, "digest").groupBy("hub", "low", "high").applyInPandas(join_group, "a binary, b binary")
    roots = components(links)

    # Copies share a digest; linked digests share a root.
    classes = spread.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull(), "key", "text_hash")).alias("smallest"))
    classes = classes.join(roots, classes["digest"] == roots["node"], "left").select(
        "digest", "smallest", F.coalesce("root", "digest").alias("root")
    )
    classes = materialize(classes, "classes")
    least = classes.groupBy("root").agg(F.min("smallest").alias("least"))
    least = least.select("root", F.col("least.key").alias("component_id"), F.col("least.text_hash").alias("component_hash"))
    classes = classes.join(least, "root").select("digest", "component_id", "component_hash")
    return described.join(classes, "digest", "left").select(
        F.col("key").alias(key),
        "text_hash",
        "n_grams",
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce("component_hash", "text_hash").alias("component_hash"),
    )


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every component: the one with the smallest id, or without any id there
    the one with the smallest text hash.

    An id may stand for several texts: each component keeps a document of its own.  Documents
    without words stay.  Of rows that repeat id and text, one stays.
    """
    found = materialize(similar_texts(docs, words=words, percent=percent), "similar")
    goes = found.filter("n_grams > 0 AND NOT (doc_id <=> component_id AND text_hash = component_hash)").select("doc_id", "text_hash")
    rows = found.filter("n_grams > 0").groupBy("doc_id", "text_hash").count().filter("count > 1")

    def matches(table: DataFrame) -> tuple:
        table = broadcast_if_small(table.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
        return table, docs["doc_id"].eqNullSafe(table["_id"]) & (F.xxhash64(docs["text"]) == table["_hash"])

    repeated = materialize(rows.select("doc_id", "text_hash"), "repeated")
    kept = docs.join(*matches(goes.unionByName(repeated)), "left_anti")
    if repeated.isEmpty():
        return kept
    again = repeated.join(goes.distinct(), ["doc_id", "text_hash"], "left_anti")
    return kept.unionByName(docs.join(*matches(again), "left_semi").dropDuplicates(["doc_id", "text"]))
