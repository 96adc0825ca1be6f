"""Alignment of two tokenizers over the same text.

Both tokenizers cut the same bytes, so their tokens are matched by where they end.  Most
tokens end at the same place in both, in long stretches with a constant shift between the
two indexes.  Such a stretch is measured by probes of growing length and taken as a whole;
only where the ends part is the text walked token by token, after which the shift is new.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from re import compile as pattern

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.tokens import VOCABULARY, encoder
from ordermart.llm.words import text_slices
from ordermart.operators.materialize import materialize
from ordermart.operators.sizing import broadcast_if_small
from ordermart.session import ship_package

PIECES = "piece_bpe_32k"
# The piece tokenizer gets longer texts in stretches of at least so many characters; it is faster on short ones.
STRETCH = 256
_SINGLE_SPACE = pattern(r"(?<=[^ ]) (?=[^ ])")


def match_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int]]:
    """All pairs of tokens that share bytes, in text order, from where the tokens end.

    They come as runs: first index in ``a``, first index in ``b``, and for how many tokens
    both go on together.  Both lists grow and have the same last value; no token is empty.
    """
    left, right, length = [], [], []
    i = j = 0
    while i < len(a):
        start, step = i, 2
        while a[i : i + step] == b[j : j + step] and i < len(a):
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i > start:
            left.append(start)
            right.append(start + j - i)
            length.append(min(i, len(a)) - start)
        while i < len(a):
            left.append(i)
            right.append(j)
            length.append(1)
            if a[i] < b[j]:
                i += 1
            elif a[i] > b[j]:
                j += 1
            else:
                i, j = i + 1, j + 1
                break
    return left, right, length


@lru_cache
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A piece tokenizer, and the bytes that each of its ids stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.vocab_size())]
    return model, [
        bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)
    ]


def piece_ids(text: str, model: sentencepiece.SentencePieceProcessor, stretch: int = STRETCH) -> list[int]:
    """The text's ids.  No piece goes on from a word into the next space, so a long text is cut
    before a single space, which the tokenizer puts back in front of what follows.  Only texts
    with the mark that pieces have for a space can get other ids; their bytes never match."""
    ids, low = [], 0
    while single := _SINGLE_SPACE.search(text, low + stretch):
        ids += model.encode(text[low : single.start()])
        low = single.end()
    return ids + model.encode(text[low:])


@lru_cache
def _group_texts(n_a: int, n_b: int) -> list[bytes]:
    """Every id as text, followed by what separates it from the next one within and after a group."""
    ids = [b"%d" % k for k in range(max(n_a, n_b))]
    return [ids[k] + mark for n, marks in ((n_a, b",|"), (n_b, b",;")) for k in range(n) for mark in (marks[:1], marks[1:])]


def align_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """One row per document: key, n_a, n_b, n_groups, groups and links.

    A is the byte-level vocabulary and B the piece vocabulary of ``folder``, which defaults to
    TOKENIZER_DIR on every executor; both read a space and the text, without special tokens.  A
    group ends wherever tokens of both end.  ``groups`` lists the ids as ``a1,a2|b1;a3|b2``.
    ``links`` has the number ``a * size of B + b`` for each pair of tokens that share bytes.

    Null and empty texts, and texts that either vocabulary can't spell byte by byte, have no
    tokens: zeros, an empty string and an empty list.  Repeated rows stay separate; other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    fields = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("n_a", T.LongType()),
            T.StructField("n_b", T.LongType()),
            T.StructField("n_groups", T.LongType()),
            T.StructField("groups", T.StringType()),
            T.StructField("links", T.ArrayType(T.LongType())),
        ]
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(VOCABULARY, folder)
        model, spelled = _pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{PIECES}.model"))
        width_a = np.array([len(words.decode_single_token_bytes(k)) for k in range(words.n_vocab)])
        width_b = np.array([len(piece) for piece in spelled])
        texts_of = _group_texts(len(width_a), len(width_b))

        def one(own: str | None) -> tuple[int, int, int, str, np.ndarray]:
            whole = f" {own}" if own else ""
            b = piece_ids(own, model) if own else []
            # The byte-level vocabulary spells every text; the other one may change white space.
            if b"".join([spelled[k] for k in b]) != whole.encode() or not own:
                return 0, 0, 0, "", np.zeros(0, np.int64)
            a, b = words.encode_to_numpy(whole, disallowed_special=()).astype(np.int64), np.array(b)
            ends_a, ends_b = np.cumsum(width_a[a]), np.cumsum(width_b[b])
            first_a, first_b, length = map(np.array, match_ends(ends_a.tolist(), ends_b.tolist()))
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            left, right = np.repeat(first_a, length) + within, np.repeat(first_b, length) + within
            closes = ends_a[left] == ends_b[right]
            last_a, last_b = left[closes], right[closes]
            # In the text of the groups, A's tokens stand after B's of all groups before, and
            # B's after A's of their own group, too.
            order = np.empty(len(a) + len(b), np.int64)
            before_a = np.repeat(np.concatenate([[0], last_b[:-1] + 1]), np.diff(last_a, prepend=-1))
            before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
            code_a, code_b = 2 * a, 2 * (b + len(width_a))
            code_a[last_a] += 1
            code_b[last_b] += 1
            order[np.arange(len(a)) + before_a] = code_a
            order[np.arange(len(b)) + before_b] = code_b
            groups = b"".join([texts_of[k] for k in order.tolist()])[:-1].decode()
            return len(a), len(b), len(last_a), groups, a[left] * len(width_b) + b[right]

        for batch in text_slices(batches, 1):
            n_a, n_b, n_groups, groups, links = zip(*map(one, batch.column(1).to_pylist()))
            ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
            counts = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, np.concatenate(links))],
                names=fields.names,
            )

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(align, fields).withColumnRenamed("key", key)


def weigh_links(aligned: DataFrame, size_b: int = 32_000) -> DataFrame:
    """Replace the column ``links`` by n_links, n_best and count_sum.

    The count of a pair of ids is the number of links between them in all rows.  ``n_best``
    is the number of the row's links whose count is the highest of their B id, ties included;
    ``count_sum`` adds up the counts of the row's links.  ``size_b`` is the size of B.
    """
    names = [name for name in aligned.columns if name != "links"]
    stored = aligned.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{name}`") for name in names]).alias("own"), "links"
    )
    stored = materialize(stored.withColumn("n_links", F.size("links").cast("long")), "aligned")
    single = stored.select("row", F.explode("links").alias("pair"))
    counts = materialize(single.groupBy("pair").agg(F.count("*").alias("n")), "pairs").withColumn("b", F.col("pair") % size_b)
    # One row per id of B at most.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("highest")))
    rated = counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    sums = single.join(broadcast_if_small(rated), "pair").groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return stored.join(sums, "row", "left").select(
        *[F.col(f"own.`{name}`") for name in names],
        "n_links",
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
    )
