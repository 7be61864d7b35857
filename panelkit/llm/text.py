"""Words of Arrow text columns as NumPy arrays.

Texts are handled as UTF-8 bytes in blocks of bounded size, so the words of a whole batch are
found and hashed without a Python loop over words. All hashes are 64 bits wide and the same on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 0x9E3779B97F4A7C17


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used alone."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def seeds(n: int, seed: int = 0) -> np.ndarray:
    """n fixed pseudo-random 64-bit numbers."""
    with np.errstate(over="ignore"):
        return mix64((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * STEP)


BYTE_CODES = seeds(256, 1)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: ASCII letters in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that separate words when punctuation doesn't count: all ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of STEP and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((STEP, pow(STEP, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def blocks(column: pa.Array, most_bytes: int = 1 << 20
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, offsets) of runs of rows; nulls count as empty texts.

    A block holds at most most_bytes, or a single longer text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        fits = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(n, max(first + 1, fits))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = BLANKS
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and for each text the range of its words."""
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    edges = offsets[:-1][full]
    first[edges] = inside[edges]
    edges = offsets[1:][full] - 1
    last[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, by one running sum over all bytes."""
    up, down = step_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:-1], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts])


def hash_windows(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words within a text, and the text of each.

    A text with fewer words, but at least one, gives one hash of all its words.
    """
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(words))
    end = bounds[1:][text]
    keep = (at + width <= end) | (at == bounds[:-1][text])
    at, text, end = at[keep], text[keep], end[keep]
    factors = seeds(width, 2) | np.uint64(1)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        total += np.where(at + k < end, padded[at + k] * factors[k], np.uint64(0))
    return mix64(total), text


def word_hashes(text: str, gaps: np.ndarray = BLANKS, fold: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the words of one text, in order."""
    found = [np.zeros(0, np.uint64)]
    for _, _, data, offsets in blocks(pa.array([text], pa.string())):
        data = data if fold is None else fold[data]
        starts, ends, _ = find_words(data, offsets, gaps)
        found.append(hash_words(data, starts, ends))
    return np.concatenate(found)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of equal keys, from batches that arrive sorted by these keys."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        change = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            change |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None:
        yield rest
