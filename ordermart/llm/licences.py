"""Licence notices in texts, found through a positional index of the notices' rare words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.words import text_slices, word_hashes
from ordermart.operators.materialize import materialize
from ordermart.session import ship_package


@dataclass(frozen=True)
class Notice:
    """A notice's text, its label, and the phrase without which the rest proves nothing.

    ``share`` is the part of the notice's words that must stand in their places.
    """

    label: str
    text: str
    phrase: str
    share: float = 0.8


def _exact(label: str, text: str) -> Notice:
    return Notice(label, text, text, 1.0)


# Phrases whose every place is counted.
BASE_NOTICES = (
    _exact("cc-by", "cc by"),
    _exact("gpl", "general public license"),
    _exact("reserved", "all rights reserved"),
)
# Further notices, as licences word them.
NOTICES = (
    _exact("mit", "mit license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "hereby granted free of charge",
    ),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    _exact("lgpl", "lesser general public license"),
    _exact("agpl", "affero general public license"),
    Notice("gpl-3.0", "gnu general public license version 3", "general public license", 0.8),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "source and binary forms",
    ),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    _exact("cc-by-nc", "cc by nc"),
    _exact("cc-by-sa", "cc by sa"),
    _exact("cc-by-nd", "cc by nd"),
    _exact("cc0", "cc0 1 0"),
    _exact("unlicense", "free and unencumbered software released into the public domain"),
)
# Empty places between documents.
GAP = 64


@dataclass
class _Template:
    notice: Notice
    words: np.ndarray
    needed: np.ndarray


def _templates(notices: tuple[Notice, ...]) -> tuple[np.ndarray, list[_Template]]:
    """All words of the notices, and each notice as numbers of such words."""
    hashes, bounds = word_hashes(pa.array([t for n in notices for t in (n.text, n.phrase)]))
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    parts = [numbers[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    templates = []
    for notice, words, phrase in zip(notices, parts[::2], parts[1::2]):
        at = next(k for k in range(len(words)) if np.array_equal(words[k : k + len(phrase)], phrase))
        templates.append(_Template(notice, words, np.arange(at, at + len(phrase))))
    return vocabulary, templates


def index_words(docs: DataFrame, notices: tuple[Notice, ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored postings of the notices' words: key, n_words, words (numbers) and places, one row a document."""
    vocabulary, _ = _templates(notices)
    fields = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("words", T.ArrayType(T.ShortType())),
            T.StructField("places", T.ArrayType(T.IntegerType())),
        ]
    )

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            hashes, bounds = word_hashes(batch.column(1))
            number = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            found = np.flatnonzero(vocabulary[number] == hashes)
            offsets = np.searchsorted(found, bounds)
            places = found - np.repeat(bounds[:-1], np.diff(offsets))
            offsets = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(offsets, pa.array(number[found], pa.int16())),
                    pa.ListArray.from_arrays(offsets, pa.array(places, pa.int32())),
                ],
                names=fields.names,
            )

    return materialize(docs.select(key, text).mapInArrow(postings, fields), "licence-words")


def _occurrences(template: _Template, word: np.ndarray, place: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the notice starts, and which share of its words stands in place there.

    ``word`` and ``place`` are postings sorted by word, then place.
    """
    keys = (word.astype(np.int64) << 40) + place
    first = np.searchsorted(word, np.arange(len(rarity) + 1))
    # The phrase must stand in place, so its rarest word leads to every occurrence.
    at = template.needed[np.argmax(rarity[template.words[template.needed]])]
    number = template.words[at]
    start = place[first[number] : first[number + 1]].astype(np.int64) - at

    def stands(k: int) -> np.ndarray:
        wanted = (int(template.words[k]) << 40) + start + k
        return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted

    for k in template.needed:
        start = start[stands(k)]
    share = sum(map(stands, range(len(template.words))), np.zeros(len(start))) / len(template.words)
    ok = share >= template.notice.share
    return start[ok], share[ok]


def scan_licences(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    base: tuple[Notice, ...] = BASE_NOTICES,
    more: tuple[Notice, ...] = NOTICES,
) -> DataFrame:
    """One row per document with the licence notices in its whole text.

    Columns: key, n_words; n_base, first_word and last_word (number of places of the base
    phrases, and their smallest and largest start, null without one); base_labels and labels
    (sorted, comma-joined, empty without one); score (the largest share of a notice's words
    that stand in place, 0 without one).  Null and empty texts have no words; repeated rows
    are scanned each.

    A notice is looked up by the rarest word of its phrase, as counted over all documents.
    """
    ship_package(docs.sparkSession)
    notices = (*base, *more)
    _, templates = _templates(notices)
    postings = index_words(docs, notices, key, text)
    size = 1 + max(int(t.words.max()) for t in templates)
    documents = postings.count()
    rarity = np.full(size, np.log1p(documents))
    for number, n in postings.select(F.explode(F.array_distinct("words")).alias("w")).groupBy("w").count().collect():
        rarity[number] = np.log1p(documents / n)
    fields = T.StructType(
        [
            T.StructField(key, postings.schema["key"].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_base", T.LongType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("last_word", T.LongType()),
            T.StructField("base_labels", T.StringType()),
            T.StructField("labels", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            n_words = batch.column(1).to_numpy()
            begins = np.cumsum(n_words + GAP) - n_words
            count = batch.column(2).value_lengths().to_numpy()
            word = batch.column(2).flatten().to_numpy()
            place = batch.column(3).flatten().to_numpy() + np.repeat(begins, count)
            order = np.lexsort((place, word))
            word, place = word[order], place[order]
            n_base, score = np.zeros(rows, np.int64), np.zeros(rows)
            first, last = np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
            base_labels, labels = [set() for _ in range(rows)], [set() for _ in range(rows)]
            for k, template in enumerate(templates):
                start, share = _occurrences(template, word, place, rarity)
                # A notice may begin a few changed words before its document's first word.
                row = np.clip(np.searchsorted(begins - GAP // 2, start, "right") - 1, 0, None)
                np.maximum.at(score, row, share)
                if k < len(base):
                    np.add.at(n_base, row, 1)
                    np.minimum.at(first, row, start - begins[row])
                    np.maximum.at(last, row, start - begins[row])
                for r in np.unique(row):
                    labels[r].add(template.notice.label)
                    if k < len(base):
                        base_labels[r].add(template.notice.label)
            none = n_base == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(n_base),
                    pa.array(first, mask=none),
                    pa.array(last, mask=none),
                    pa.array([",".join(sorted(x)) for x in base_labels]),
                    pa.array([",".join(sorted(x)) for x in labels]),
                    pa.array(score),
                ],
                names=fields.names,
            )

    return postings.mapInArrow(match, fields)
