"""The language of a text by cross-parsing against labelled text.

Each language's labelled text is turned into a suffix automaton, which accepts exactly the
strings that occur in it.  A text is cut greedily into the longest phrases that a language's
automaton accepts; the language that needs the fewest phrases, weighted by the bits that
point to a place in its text, is the text's own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.words import text_bytes, text_slices
from ordermart.session import ship_package

# Labelled text that is learned of each language: so many pieces of so many characters.
SAMPLE_PIECES = 120
PIECE_CHARS = 400
# A text is parsed in stretches of so many letters, side by side; phrases end with them.
STRETCH = 2048

# Letters of any script keep their bytes (A-Z lower-cased), everything else is a gap (0).
_LETTERS = bytes([*[0] * 0x41, *range(0x61, 0x7B), *[0] * 6, *range(0x61, 0x7B), *[0] * 5, *range(0x80, 0x100)])


@dataclass
class Languages:
    """``tables[k]`` maps (state, code) of language k to the next state, and to 1 in the lowest
    bit where a phrase ends before the code."""

    names: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray


def letters_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, gaps reduced to one byte 0, and each text's bounds among them."""
    raw, bounds = text_bytes(column)
    letters = np.frombuffer(raw.tobytes().translate(_LETTERS), np.uint8)
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    return letters[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton of all substrings of ``text``; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and byte not in step[at]:
            step[at][byte] = new
            at = link[at]
        if at != -1:
            to = step[at][byte]
            if length[to] != length[at] + 1:
                copy = len(step)
                step.append(dict(step[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at != -1 and step[at].get(byte) == to:
                    step[at][byte] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return step


def learn(texts: dict[str, list[bytes]]) -> Languages:
    """An automaton for all of each language's pieces of letters.

    A phrase is either a place in the language's text or a byte that the text lacks, so its bits
    grow with the text: much text makes long phrases, and little text is no advantage.
    """
    names = sorted(texts)
    joined = [b"\0".join(texts[name]) for name in names]
    used = sorted(set(b"".join(joined)))
    codes = np.full(256, len(used), np.uint8)
    codes[used] = np.arange(len(used))
    width = len(used) + 1  # the last code stands for bytes that no language's text has
    tables = []
    for text in joined:
        step = suffix_automaton(text)
        # A byte that the text lacks leads to one more state, which every next code leaves for a new phrase.
        start = np.full(width, len(step) * width)
        for byte, to in step[0].items():
            start[codes[byte]] = to * width
        table = np.tile(start * 2 + 1, (len(step) + 1, 1))
        table[0] -= 1
        for state, steps in enumerate(step):
            for byte, to in steps.items():
                table[state, codes[byte]] = to * width * 2
        tables.append(table.astype(np.int32).ravel())
    return Languages(names, codes, tables, np.log2([len(text) + 256 for text in joined]))


def phrases(languages: Languages, letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of phrases that each text (row) takes in each language (column)."""
    lengths = np.diff(bounds)
    stretches = -(-lengths // STRETCH)
    total = int(stretches.sum())
    counts = np.zeros((len(languages.names), total), np.int64)
    row = np.repeat(np.arange(len(lengths)), stretches)
    start = bounds[:-1][row] + (np.arange(total) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * STRETCH
    size = np.minimum(bounds[1:][row] - start, STRETCH)
    order = np.argsort(-size, kind="stable")  # the stretches still running are always the first ones
    start, size = start[order], size[order]
    code = languages.codes[letters]
    for low in range(0, total, 4096):
        at, left = start[low : low + 4096], size[low : low + 4096]
        running = np.searchsorted(-left, -np.arange(left[0]), "left")
        for k, table in enumerate(languages.tables):
            state = np.zeros(len(at), np.int32)
            found = np.zeros(len(at), np.int32)
            for i, n in enumerate(running):
                moved = table[(state[:n] >> 1) + code[at[:n] + i]]
                found[:n] += moved & 1
                state[:n] = moved
            counts[k, order[low : low + 4096]] = found + 1
    sums = np.zeros((len(lengths), len(languages.names)), np.int64)
    np.add.at(sums, row, counts.T)
    return sums


def sample_letters(docs: DataFrame, label: str, text: str, pieces: int, chars: int) -> dict[str, list[bytes]]:
    """About ``pieces`` random pieces of labelled text per language, as letters."""
    labelled = docs.filter(F.col(label).isNotNull() & (F.length(text) > 0))
    counts = {name: n for name, n in labelled.groupBy(label).count().collect()}
    if not counts:
        return {}
    share = F.element_at(F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, pieces / n))), F.col(label))
    draw = F.pmod(F.xxhash64(text, F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    start = 1 + F.pmod(F.xxhash64(text, F.lit(2)), F.greatest(F.length(text) - chars, F.lit(1))).cast("int")
    rows = labelled.filter(draw < share).select(label, F.col(text).substr(start, F.lit(chars))).dropDuplicates().collect()
    found: dict[str, list[bytes]] = {}
    for name, piece in sorted(rows):
        letters, _ = letters_of(pa.array([piece]))
        if letters.any():
            found.setdefault(name, []).append(letters.tobytes())
    return found


def _agreeing(texts: dict[str, list[bytes]]) -> dict[str, list[bytes]]:
    """The pieces whose label agrees with what the other half of the pieces says of them."""
    if len(texts) < 2:
        return texts
    kept = {name: [] for name in texts}
    for half in (0, 1):
        languages = learn({name: pieces[half::2] for name, pieces in texts.items()})
        for name, pieces in texts.items():
            others = pieces[1 - half :: 2]
            bounds = np.cumsum([0, *map(len, others)])
            found = (phrases(languages, np.frombuffer(b"".join(others), np.uint8), bounds) * languages.bits).argmin(axis=1)
            kept[name] += [piece for piece, k in zip(others, found) if languages.names[k] == name]
    return {name: kept[name] if len(texts[name]) >= 4 and kept[name] else texts[name] for name in texts}


def train(
    docs: DataFrame, label: str = "lang", text: str = "text", pieces: int = SAMPLE_PIECES, chars: int = PIECE_CHARS
) -> Languages | None:
    """Languages learned from a bounded sample of the labelled ``docs``; None without any.

    Labels may be wrong in places: a piece that the rest of the sample takes for another
    language is left out.
    """
    texts = sample_letters(docs, label, text, pieces, chars)
    return learn(_agreeing(texts)) if texts else None


def identify(
    docs: DataFrame, languages: Languages | None, text: str = "text", keep: tuple[str, ...] | None = None
) -> DataFrame:
    """``docs`` with lang_pred and score for every whole text.

    A phrase ends at the latest after 2,048 letters, so that much longer texts have a few more.
    ``keep`` names the columns of ``docs`` that are wanted back, by default all of them.

    ``score`` is the winner's lead: the runner-up's share of both languages' bits, so one
    half is a tie (the first name in the alphabet then wins) and more is surer.  A text that
    is null or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    Existing columns of those names are replaced.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(languages)
    rest = docs.drop("lang_pred", "score")
    text_at = rest.columns.index(text)
    returned = [k for k, name in enumerate(rest.columns) if keep is None or name in keep]
    fields = T.StructType(
        [
            *[rest.schema.fields[k] for k in returned],
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def has_letter(value: pa.Scalar) -> bool:
        return any(map(str.isalpha, value.as_py() or ""))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = model.value
        for batch in text_slices(batches, text_at):
            texts = batch.column(text_at)
            letters, bounds = letters_of(texts)
            inside = np.concatenate([[0], np.cumsum((letters > 0x60) & (letters < 0x7B))])[bounds]
            known = np.diff(inside) > 0
            for k in np.flatnonzero(~known):  # letters of other scripts only, or none
                known[k] = has_letter(texts[k])
            names, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            if learned is not None and len(texts):
                cost = phrases(learned, letters, bounds) * learned.bits
                best = cost.argmin(axis=1)
                ranked = np.sort(cost, axis=1)
                names = np.where(known, np.array(learned.names, object)[best], names)
                second = ranked[:, 1] if ranked.shape[1] > 1 else 2 * ranked[:, 0]
                score = np.where(known, second / np.maximum(ranked[:, 0] + second, 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in returned], pa.array(names, pa.string()), pa.array(score)], names=fields.names
            )

    return rest.mapInArrow(predict, fields)
