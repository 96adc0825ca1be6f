"""Words of whole texts as 64-bit hashes, straight from Arrow buffers.

A batch of texts never becomes Python strings: the byte buffer is classified, cut into
words and hashed in slices of bounded size, so memory follows the batch, not the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
# Text whose words a Python worker holds at a time.
BATCH_BYTES = 1 << 22

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _table(separators: bytes) -> bytes:
    """Lower-cases A-Z and turns separators into zero bytes; a zero byte that is no separator
    takes the place of "A", which lower-casing leaves unused."""
    table = bytearray(range(256))
    table[0x41:0x5B] = range(0x61, 0x7B)
    table[0] = 0x41
    for byte in separators:
        table[byte] = 0
    return bytes(table)


# Words of ASCII letters and digits and of every non-ASCII character.
ALPHANUMERIC = _table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
# Words of everything but ASCII white space.
NOT_SPACE = _table(b" \t\n\v\f\r")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts and the last one ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``BATCH_BYTES`` of text, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + BATCH_BYTES, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def word_hashes(column: pa.Array, word_table: bytes = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the bounds of each text's words among them.

    Null and empty texts have no words.  Words of any length are hashed whole.
    """
    raw, bounds = text_bytes(column)
    starts_text = np.zeros(len(raw) + 1, bool)
    starts_text[bounds] = True
    hashes, places = [], []
    powers = np.multiply.accumulate(np.full(64, _MULTIPLIER, np.uint64))
    low = 0
    while low < len(raw):
        high = min(low + SLICE_BYTES, len(raw))
        while high < len(raw) and word_table[raw[high]] and not starts_text[high]:
            high += 1
        piece = np.frombuffer(raw[low:high].tobytes().translate(word_table), np.uint8)
        inside = piece != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1] | starts_text[low + 1 : high]
        kept = piece[inside]
        begins = np.flatnonzero(first[inside])
        if len(begins):
            lengths = np.diff(begins, append=len(kept))
            if lengths.max() > len(powers):
                powers = np.multiply.accumulate(np.full(int(lengths.max()), _MULTIPLIER, np.uint64))
            place = np.arange(len(kept)) - np.repeat(begins, lengths)
            hashes.append(mix(np.add.reduceat((kept + np.uint64(1)) * powers[place], begins)))
            places.append(np.flatnonzero(first) + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def phrase_hashes(phrase: str) -> np.ndarray:
    """Hashes of one phrase's words."""
    return word_hashes(pa.array([phrase]))[0]
