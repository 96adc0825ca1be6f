"""Document quality by co-training: one classifier reads the text, one the page's metadata.

Both start from the labelled documents.  In each round each classifier labels the unlabelled
documents that it is sure of, and the other one learns from them.  Their probabilities are
then calibrated on labelled documents that neither has learned from, and combined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.words import mix, text_bytes, text_slices, word_hashes
from ordermart.operators.materialize import materialize
from ordermart.session import ship_package

# Documents that the classifiers learn from: so many labelled and so many unlabelled ones.
SAMPLE_LABELLED = 8_000
SAMPLE_UNLABELLED = 4_000
# Words whose presence the text classifier weighs: those that say most about the class.
TELLING_WORDS = 200
# A telling word stands in at least so many documents, and its chi-squared is above this.
RARE, CHANCE = 12, 30
ROUNDS = 3
SURE = 0.97
METADATA_BUCKETS = 64

# Classes: low quality, good, and good prose with toxic words.
LOW, GOOD, TOXIC = range(3)


def text_style(column: pa.Array, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shares that tell prose from junk: capitals, digits, marks, spaces, repeated and distinct
    words, and the length of words and lines."""
    raw, ends = text_bytes(column)
    kinds = np.zeros(256, np.int64)
    kinds[[*range(0x41, 0x5B)]] = 1
    kinds[[*range(0x30, 0x3A)]] = 2
    kinds[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 3
    kinds[[9, 13, 32]] = 4
    kinds[10] = 5
    kinds[[*b",."]] = 6
    table = bytes(kinds.astype(np.uint8))
    kind = np.frombuffer(raw.tobytes().translate(table), np.uint8)
    n = np.maximum(np.diff(ends), 1)
    shares = []
    for k in range(1, 7):
        at = np.flatnonzero(kind == k)
        shares.append(np.diff(np.searchsorted(at, ends)) / n)
    n_words = np.diff(bounds)
    same = np.flatnonzero(words[1:] == words[:-1]) + 1
    shares.append(np.diff(np.searchsorted(same, bounds)) / np.maximum(n_words, 1))
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    shares.append(distinct / np.maximum(n_words, 1))
    shares.append(np.minimum(n / np.maximum(n_words, 1) / 20, 2))
    shares.append(np.log1p(n_words) / 10)
    return np.stack(shares, axis=1)


@dataclass
class Softmax:
    """A linear classifier over standardised columns, with a temperature set by calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]) / self.temperature

    def log_probability(self, x: np.ndarray) -> np.ndarray:
        z = self.logits(x)
        z = z - z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        def loss(temperature: float) -> float:
            self.temperature = temperature
            return -self.log_probability(x)[np.arange(len(y)), y].mean()

        self.temperature = min(np.geomspace(0.5, 20, 60), key=loss) if len(y) else 1.0


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 250, decay: float = 1e-3) -> Softmax:
    """Regularised multinomial logistic regression by Adam."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    target = np.eye(classes)[y]
    w, m, v = (np.zeros((z.shape[1], classes)) for _ in range(3))
    for step in range(1, steps + 1):
        p = z @ w
        p = np.exp(p - p.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        gradient = z.T @ (p - target) / len(z) + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Softmax(mean, scale, w)


@dataclass
class QualityModel:
    """Both calibrated views, how common the classes are, and the words whose presence counts."""

    words: np.ndarray
    text: Softmax
    metadata: Softmax
    prior: np.ndarray

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """The views' evidence together: each is independent of the other given the class."""
        z = self.text.log_probability(text) + self.metadata.log_probability(metadata) - np.log(self.prior)
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _presence(telling: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A column for each telling word: whether the text has it."""
    found = np.zeros((len(bounds) - 1, len(telling)), np.float32)
    if len(telling) and len(words):
        at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
        hit = np.flatnonzero(telling[at] == words)
        found[np.searchsorted(bounds, hit, "right") - 1, at[hit]] = 1
    return found


def _metadata(columns: list[pa.Array]) -> np.ndarray:
    """Hashed one-hot columns of all metadata values; numbers count by their magnitude."""
    rows = len(columns[0]) if columns else 0
    found = np.zeros((rows, METADATA_BUCKETS))
    for number, column in enumerate(columns):
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            values = np.nan_to_num(np.asarray(column.to_numpy(zero_copy_only=False), float))
            code = np.floor(np.log2(np.maximum(values, 0) + 1) * 2).astype(np.uint64)
        else:
            values = column.cast(pa.string()).fill_null("").dictionary_encode()
            code = np.array([crc32(v.encode()) for v in values.dictionary.to_pylist()], np.uint64)[values.indices.to_numpy()]
        code = mix(code + np.uint64(number << 32))
        found[np.arange(rows), (code % np.uint64(METADATA_BUCKETS)).astype(int)] = 1
    return found


def _telling(words: list[np.ndarray], y: np.ndarray, keep: int) -> np.ndarray:
    """The words whose presence says most about the class, as sorted hashes."""
    if not words:
        return np.zeros(0, np.uint64)
    flat = np.concatenate(words)
    vocabulary, number, often = np.unique(flat, return_inverse=True, return_counts=True)
    counts = np.zeros((len(vocabulary), 3))
    np.add.at(counts, (number, np.repeat(y, [len(w) for w in words])), 1)
    docs = np.maximum(np.bincount(y, minlength=3), 1)
    expected = often[:, None] * (docs / docs.sum())
    # Chi-squared of presence against the class; a word of a few documents says nothing yet.
    score = np.where(often >= RARE, ((counts - expected) ** 2 / expected).sum(axis=1), 0)
    best = np.argsort(-score, kind="stable")[:keep]
    return np.sort(vocabulary[best[score[best] > CHANCE]])


def co_train(
    words: list[np.ndarray], style: np.ndarray, metadata: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, sure: float = SURE
) -> QualityModel:
    """Learn from documents' distinct words, style and metadata; ``y`` is -1 where unlabelled.

    Every fifth labelled document is kept back for calibration.
    """
    labelled = np.flatnonzero(y >= 0)
    held, known = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    # Copies would make any of their words look telling.
    once = list({words[i].tobytes(): i for i in known}.values())
    telling = _telling([words[i] for i in once], y[once], TELLING_WORDS)
    bounds = np.cumsum([0, *map(len, words)])
    text = np.hstack([style, _presence(telling, np.concatenate([*words, np.zeros(0, np.uint64)]), bounds)])
    views, taught = (text, metadata), [y.copy(), y.copy()]
    for t in taught:
        t[held] = -1
    for left in reversed(range(rounds + 1)):
        models = [fit_softmax(view[t >= 0], t[t >= 0], 3) for view, t in zip(views, taught)]
        for model, view in zip(models, views):
            model.calibrate(view[held], y[held])
        if left:
            for k, (model, view) in enumerate(zip(models, views)):
                p = np.exp(model.log_probability(view))
                pseudo = np.where((p.max(axis=1) >= sure) & (y < 0), p.argmax(axis=1), -1)
                other = taught[1 - k]
                other[(other < 0) & (pseudo >= 0)] = pseudo[(other < 0) & (pseudo >= 0)]
    prior = (np.bincount(y[labelled], minlength=3) + 1) / (len(labelled) + 3)
    return QualityModel(telling, *models, prior)


def train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: tuple[str, ...] = ("source", "lang", "n_chars"),
    labelled: int = SAMPLE_LABELLED,
    unlabelled: int = SAMPLE_UNLABELLED,
) -> QualityModel | None:
    """Learn from at most ``labelled`` + ``unlabelled`` documents; None without labelled ones.

    ``labels`` holds doc_id, quality (0 low, 1 good) and toxic (1 toxic).  Labels with a null
    in either of the first two are left out; of contradicting ones the lowest counts.
    """
    ship_package(docs.sparkSession)
    label = F.when(F.col("quality") == 0, LOW).when(F.col("toxic") == 1, TOXIC).otherwise(GOOD)
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min(label).alias("y"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = known.orderBy(order, "doc_id").limit(labelled)
    others = docs.select("doc_id").filter("doc_id IS NOT NULL").distinct().join(known, "doc_id", "left_anti")
    others = others.orderBy(order, "doc_id").limit(unlabelled).withColumn("y", F.lit(-1))
    chosen = materialize(chosen.unionByName(others), "labels")

    columns = [c for c in metadata if c in docs.columns]
    rows = docs.select("doc_id", "text", *columns).join(F.broadcast(chosen), "doc_id").select("y", "text", *columns)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            words, bounds = word_hashes(batch.column(1))
            distinct = [np.unique(words[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(distinct, pa.binary()),
                    pa.array(list(text_style(batch.column(1), words, bounds)), pa.list_(pa.float64())),
                    pa.array(list(_metadata(batch.columns[2:]) if columns else np.zeros((len(distinct), 1))), pa.list_(pa.float64())),
                ],
                names=["y", "words", "style", "metadata"],
            )

    found = rows.mapInArrow(features, "y int, words binary, style array<double>, metadata array<double>")
    # Ids may repeat in ``docs``: the bound holds for rows, too.
    found = found.orderBy(F.xxhash64("words"), "y").limit(2 * (labelled + unlabelled)).toPandas()
    y = found["y"].to_numpy(np.int64)
    if not (y >= 0).any():
        return None
    words = [np.frombuffer(w, np.uint64) for w in found["words"]]
    return co_train(words, np.stack(found["style"]), np.stack(found["metadata"]), y)


def score(
    docs: DataFrame,
    model: QualityModel | None,
    metadata: tuple[str, ...] = ("source", "lang", "n_chars"),
    keep: tuple[str, ...] | None = None,
) -> DataFrame:
    """``docs`` with quality (probability of good prose), toxic (of toxic words) and accepted.

    ``keep`` names the columns of ``docs`` that are wanted back, by default all of them.

    A document is accepted unless low quality and toxicity together are likelier than not.
    Null texts count as empty; without a model every document is accepted with null scores.
    Existing columns of those names are replaced.
    """
    ship_package(docs.sparkSession)
    rest = docs.drop("quality", "toxic", "accepted")
    if model is None:
        none = F.lit(None).cast("double")
        rest = rest.select(*(keep or rest.columns))
        return rest.withColumns({"quality": none, "toxic": none, "accepted": F.lit(True)})
    learned = docs.sparkSession.sparkContext.broadcast(model)
    text_at = rest.columns.index("text")
    views = [rest.columns.index(c) for c in metadata if c in rest.columns]
    returned = [k for k, name in enumerate(rest.columns) if keep is None or name in keep]
    fields = T.StructType(
        [
            *[rest.schema.fields[k] for k in returned],
            T.StructField("quality", T.DoubleType()),
            T.StructField("toxic", T.DoubleType()),
            T.StructField("accepted", T.BooleanType()),
        ]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_at):
            texts = batch.column(text_at)
            words, bounds = word_hashes(texts)
            text = np.hstack([text_style(texts, words, bounds), _presence(learned.value.words, words, bounds)])
            view = _metadata([batch.column(k) for k in views]) if views else np.zeros((len(text), 1))
            p = learned.value.probability(text, view)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in returned], pa.array(1 - p[:, LOW]), pa.array(p[:, TOXIC]), pa.array(p[:, GOOD] >= 0.5)],
                names=fields.names,
            )

    return rest.mapInArrow(predict, fields)
