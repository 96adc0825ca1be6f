"""Find benchmark passages in training text through a positional inverted index.

The index is split by documents: every segment holds the postings of some whole documents
(word, place), so building it shuffles nothing and a search runs on all segments at once.
A passage is looked up from its rarest word: that word's postings, shifted by its place in
the passage, are intersected with those of the next rarest, and so on.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.words import text_slices, word_hashes
from ordermart.operators.materialize import materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.session import ship_package

WINDOW = 13
# Words of a segment, unless one document alone is longer.
SEGMENT_WORDS = 1 << 20
# Empty places between documents, so that no match reaches over a border.
GAP = 64
# Benchmark text that is searched for in one pass; more of it is searched for in blocks.
BLOCK_CHARS = 8_000_000
# Candidate places that are checked together.
CANDIDATES = 1 << 21


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of all words of ``text`` and return the stored index.

    Each row is one segment: its documents' keys and numbers of words, the sorted word
    hashes, how often each occurs, and where.  Null or empty texts have no postings but
    keep their place; repeated rows and repeated or null keys are separate documents.
    """
    ship_package(docs.sparkSession)
    fields = T.StructType(
        [
            T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            *(T.StructField(name, T.BinaryType()) for name in ("terms", "counts", "places")),
        ]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            words, bounds = word_hashes(batch.column(1))
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + SEGMENT_WORDS, "right")) - 1)
                own = words[bounds[low] : bounds[high]]
                lengths = np.diff(bounds[low : high + 1])
                order = np.argsort(own, kind="stable")
                first = np.flatnonzero(np.diff(own[order], prepend=~own[order[:1]]))
                counts = np.diff(first, append=len(own))
                places = order + np.repeat(np.arange(high - low) * GAP, lengths)[order]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column(0).slice(low, high - low).to_pylist()], pa.list_(batch.schema.field(0).type)),
                        pa.array([lengths.tolist()], pa.list_(pa.int64())),
                        pa.array([own[order[first]].tobytes()], pa.binary()),
                        pa.array([counts.astype(np.uint32).tobytes()], pa.binary()),
                        pa.array([places.astype(np.uint32).tobytes()], pa.binary()),
                    ],
                    names=fields.names,
                )
                low = high

    index = docs.select(F.col(key), F.col(text)).mapInArrow(segments, fields)
    return materialize(index.withColumn("segment", F.monotonically_increasing_id()), "postings")


@dataclass
class Passages:
    """Windows of benchmark items: one row of ``words`` each (places in ``terms``; -1 after its end)."""

    terms: np.ndarray
    words: np.ndarray
    item: np.ndarray
    names: list[str]


def cut_passages(items: list[tuple], window: int) -> Passages:
    """All runs of ``window`` words of (name, text) items; a shorter item is one run, an empty one none."""
    hashes, bounds = word_hashes(pa.array([text for _, text in items], pa.large_string()))
    terms, numbers = np.unique(hashes, return_inverse=True)
    lengths = np.diff(bounds)
    runs = np.where(lengths, np.maximum(lengths - window + 1, 1), 0)
    item = np.repeat(np.arange(len(items)), runs)
    start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + bounds[:-1][item]
    at = start[:, None] + np.arange(window)
    inside = at < bounds[1:][item][:, None]
    words = np.where(inside, numbers[np.minimum(at, max(len(numbers) - 1, 0))], -1) if len(numbers) else np.zeros((0, window), int)
    return Passages(terms, words.astype(np.int32), item, ["" if name is None else str(name) for name, _ in items])


class Segment:
    """One row of the index, ready to be searched."""

    def __init__(self, terms: bytes, counts: bytes, places: bytes) -> None:
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        self.places = np.frombuffer(places, np.uint32).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        # Postings as one sorted list, so that a (word, place) pair is found by binary search.
        self.keys = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) + self.places

    def has(self, term: np.ndarray, place: np.ndarray, slack: int) -> np.ndarray:
        """Whether the word stands within ``slack`` of the place."""
        key = (term << 32) + place
        at = np.searchsorted(self.keys, key - slack)
        if not len(self.keys):
            return np.zeros(len(key), bool)
        return (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] - key <= slack)

    def find(self, passages: Passages, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur, and where they start; each word may be off its place by ``slack``."""
        if not len(self.terms) or not len(passages.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, passages.terms), len(self.terms) - 1)
        number = np.where(self.terms[at] == passages.terms, at, -1)
        used = passages.words >= 0
        term = np.where(used, number[passages.words], -1)
        whole = np.flatnonzero(((term >= 0) | ~used).all(axis=1))
        term, used = term[whole], used[whole]
        often = np.where(used, self.counts[term], np.iinfo(np.int64).max)
        order = np.argsort(often, axis=1, kind="stable")
        rarest = np.take_along_axis(often, order[:, :1], 1)[:, 0]
        found, starts = [], []
        low, total = 0, np.cumsum(rarest)
        while low < len(whole):
            high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + CANDIDATES, "right")))
            n = rarest[low:high]
            row = np.repeat(np.arange(low, high), n)
            posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.first[term[row, order[row, 0]]]
            start = self.places[posting] - order[row, 0]
            for k in range(1, order.shape[1]):
                offset = order[row, k]
                ok = ~used[row, offset] | self.has(term[row, offset], start + offset, slack)
                row, start = row[ok], start[ok]
            found.append(whole[row])
            starts.append(start)
            low = high
        return np.concatenate([*found, np.zeros(0, np.int64)]), np.concatenate([*starts, np.zeros(0, np.int64)])


def _search_block(index: DataFrame, items: list[tuple], window: int, slack: int) -> DataFrame:
    passages = index.sparkSession.sparkContext.broadcast(cut_passages(items, window))
    fields = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("number", T.IntegerType()),
            T.StructField("key", index.schema["keys"].dataType.elementType),
            T.StructField("n_words", T.LongType()),
            T.StructField("hits", T.ArrayType(T.IntegerType())),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("near_items", T.ArrayType(T.StringType())),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = passages.value
        size = (wanted.words >= 0).sum(axis=1)
        for batch in batches:
            for k in range(batch.num_rows):
                number, keys, lengths, *postings = (batch.column(c)[k] for c in range(6))
                lengths = np.array(lengths.as_py(), np.int64)
                begins = np.cumsum(lengths) - lengths + np.arange(len(lengths)) * GAP
                segment = Segment(*(p.as_py() for p in postings))
                hits = [[] for _ in lengths]
                names = {False: [[] for _ in lengths], True: [[] for _ in lengths]}
                for near in (False, True):
                    row, start = segment.find(wanted, slack if near else 0)
                    # The window's anchor word is inside the document even where its start is not.
                    doc = np.clip(np.searchsorted(begins, start + (slack if near else 0), "right") - 1, 0, None)
                    for d, item in np.unique(np.stack([doc, wanted.item[row]]), axis=1).T if len(row) else ():
                        names[near][d].append(wanted.names[item])
                    if not near and len(row):
                        n = size[row]
                        each = np.unique(np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum()))
                        which = np.searchsorted(begins, each, "right") - 1
                        for d in np.unique(which):
                            hits[d] = (each[which == d] - begins[d]).tolist()
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number.as_py()] * n, pa.int64()),
                        pa.array(range(n), pa.int32()),
                        keys.values,
                        pa.array(lengths),
                        pa.array(hits, pa.list_(pa.int32())),
                        pa.array(names[False], pa.list_(pa.string())),
                        pa.array(names[True], pa.list_(pa.string())),
                    ],
                    names=fields.names,
                )

    return index.select("segment", "keys", "lengths", "terms", "counts", "places").mapInArrow(search, fields)


def search_index(
    index: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW, slack: int = 2
) -> DataFrame:
    """Every indexed document with the benchmark passages that it holds.

    Columns: key, n_words, hits (places of the words inside exact occurrences, from 0),
    items (items with an exact occurrence) and near_items (items of which a window occurs
    with each word at most ``slack`` places off; exact ones included).  Items without a name
    go by the empty string; repeated items count once.  An empty benchmark hits nothing.

    The benchmark is searched for in blocks of about ``BLOCK_CHARS`` characters, so what is
    sent to the executors stays small however long the benchmark is.
    """
    chars = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    spread = benchmark.select(item, text, F.pmod(F.xxhash64(item, text), F.lit(blocks)).alias("block"))
    found = None
    for block in range(blocks):
        items = [tuple(r) for r in spread.filter(F.col("block") == block).select(item, text).collect()]
        part = _search_block(index, items, window, slack)
        found = part if found is None else found.unionByName(part)

    def merged(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    if blocks > 1:
        found = found.groupBy("segment", "number").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"), merged("hits"), merged("items"), merged("near_items")
        )
    return found.select(
        "key", "n_words", "hits", *(F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", share: int = 20) -> DataFrame:
    """One row per document: how many of its words benchmark passages cover, and which items.

    A document is contaminated when at least one word in ``share`` lies inside a passage.
    """
    found = search_index(build_index(docs, key), benchmark)
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("key").alias(key),
        "n_words",
        n_hit.alias("n_hit"),
        "items",
        "near_items",
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without the contaminated ones.

    Rows are matched by a digest of their text, so repeated or null ids do no harm; rows
    without text stay.
    """
    digest = F.sha2("text", 256)
    texts = docs.select(digest.alias("_digest"), "text")
    bad = contamination(texts, benchmark, "_digest").filter("contaminated").select("_digest").distinct()
    bad = broadcast_if_small(materialize(bad, "contaminated"))
    return docs.join(bad, digest == bad["_digest"], "left_anti")
