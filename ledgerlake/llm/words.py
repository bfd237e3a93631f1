"""Splitting many texts into hashed words at once, as NumPy arrays.

The scanning operators look at every word of every document. Doing this byte
by byte in NumPy over a few megabytes of joined texts keeps their cost near
that of reading the text, and the memory of a task independent of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SPACE = 32
#: Bytes of text that are handled at once; a single longer text is its own piece.
PIECE_BYTES = 1 << 20

#: Rows that a Python worker gets at once; documents are long, and Spark's own limit of 10,000 is meant for short rows.
BATCH_ROWS = 1_000


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers in batches of BATCH_ROWS."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def byte_table(separators: Iterable[int]) -> bytes:
    """A translation table: A-Z to lower case, every separator to a space."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


#: Words are what stands between white space.
SPACED = byte_table(range(0x09, 0x0E))
#: Words are letters and digits; anything outside ASCII counts as a letter.
ALPHANUMERIC = byte_table(b for b in range(0x80) if not chr(b).isalnum())
#: Words are letters.
ALPHABETIC = byte_table(b for b in range(0x80) if not chr(b).isalpha())


def pieces(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) in runs of about PIECE_BYTES."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        encoded = (text.as_py() or "").encode("utf-8", "surrogatepass")
        if run and size + len(encoded) > PIECE_BYTES:
            yield first, run
            first, size, run = i, 0, []
        run.append(encoded)
        size += len(encoded)
    if run:
        yield first, run


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_STEP = 0x5851F42D4C957F2D


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    factors = np.full(max(n, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)[:n]


class Words:
    """The words of several texts, in order.

    ``hashes``: a 64-bit hash per word; ``bounds``: text i has the words
    ``bounds[i]`` to ``bounds[i + 1]``; ``starts``, ``ends``: each word's place
    in ``data``, the joined and translated bytes.
    """

    def __init__(self, encoded: list[bytes], table: bytes):
        self.data = np.frombuffer((b" ".join(encoded) + b" ").translate(table), dtype=np.uint8)
        inside = self.data != SPACE
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum([len(x) + 1 for x in encoded])])
        self.bounds = np.searchsorted(self.starts, offsets)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        if len(lengths):
            place = np.arange(lengths.sum()) - np.repeat(first, lengths)
            values = _BYTE_VALUES[self.data[inside]] * powers(_STEP, int(lengths.max()))[place]
            self.hashes = mixed(np.add.reduceat(values, first))
        else:
            self.hashes = np.zeros(0, dtype=np.uint64)

    def texts_of_words(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(powers(_STEP, length)):
        total += hashes[k : k + n] * factor
    return mixed(total)


def hash_word(word: str) -> int:
    """The hash that Words gives to a single word."""
    return int(Words([word.encode()], bytes(range(256))).hashes[0])
