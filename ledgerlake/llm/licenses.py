"""License texts and notices in documents.

A notice of a sentence or two is looked up by one word that it can't do
without, and aligned word by word. A license's full text is looked up by all
runs of words that it shares with a document; those in the same order make a
copy. SPDX tags are read as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .words import ALPHANUMERIC, Words, limit_batches, pieces, run_hashes

#: Notices of more words are compared by runs of RUN words.
SHORT, RUN = 60, 3
#: Inserted or missing words that an alignment may drift by.
BAND = 8
#: Least share of a notice's words, in order, that counts as a match.
LEAST_COVERAGE = 0.7

_ID = rb"[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?"
#: An SPDX tag with its license expression.
TAG = re.compile(rb"SPDX-License-Identifier:[ \t]*\(*[ \t]*" + _ID + rb"(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+" + _ID + rb")*")
#: The licenses of an expression; what follows WITH is an exception.
TAGGED = re.compile(rb"(?<![A-Za-z0-9.+-])(WITH[ \t(]+)?(?!(?:AND|OR|WITH)\b)(" + _ID + rb")")


def known_notices() -> list[tuple[str, str]]:
    """(license, wording) of the notices and full texts kept beside this module.

    Licenses go by their SPDX identifier, or by the family's name where a
    notice doesn't say which version. Words in braces must be in a match.
    """
    folder = files(__package__)
    notices = [tuple(line.split("\t")) for line in folder.joinpath("license_notices.tsv").read_text("utf-8").splitlines()]
    texts = sorted(folder.joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return notices + [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in texts]


def align(notice: list[int], text: list[int]) -> tuple[int, int, int]:
    """(words matched, first, last place in ``text``) of the best alignment that drifts by BAND words at most.

    Words match in order; each word skipped on either side costs half a match.
    """
    best = (0.0, 0, 0, 0)
    before: dict[int, tuple[float, int, int]] = {}
    for i, word in enumerate(notice):
        row: dict[int, tuple[float, int, int]] = {}
        for j in range(max(0, i - BAND), min(len(text), i + 2 * BAND + 1)):
            options = []
            if text[j] == word:
                score, matched, first = before.get(j - 1, (0.0, 0, j))
                options.append((score + 1, matched + 1, first))
                best = max(best, (score + 1, matched + 1, -first, j))
            for x in (before.get(j), row.get(j - 1)):
                if x and x[0] > 0.5:
                    options.append((x[0] - 0.5, x[1], x[2]))
            if options:
                row[j] = max(options)
        before = row
    return best[1], -best[2], best[3]


def rising(places: list[int]) -> list[int]:
    """Indexes of a longest strictly rising part of ``places``."""
    tails, ends, before = [], [], []
    for i, place in enumerate(places):
        k = bisect_left(tails, place)
        before.append(ends[k - 1] if k else -1)
        tails[k:k + 1], ends[k:k + 1] = [place], [i]
    found, i = [], ends[-1]
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def copies(here: np.ndarray, there: np.ndarray, length: int, needed: float) -> Iterator[tuple[int, int, int]]:
    """(words matched, first, last place) of each copy of a text of ``length`` words.

    Run ``i`` stands at ``here[i]`` in the document and at ``there[i]`` in the
    text. A copy may drift by a quarter of the text's words.
    """
    while RUN * len(np.unique(there)) >= needed:
        shifts = here - there
        values, counts = np.unique(shifts, return_counts=True)
        away = np.abs(shifts - values[counts.argmax()])
        near = np.flatnonzero(away <= max(BAND, length // 4))
        chain = near[rising(there[near].tolist())]
        matched = RUN + int(np.minimum(np.minimum(np.diff(here[chain]), np.diff(there[chain])), RUN).sum())
        rest = away > BAND
        if matched >= needed:
            first, last = int(here[chain[0]]), int(here[chain[-1]]) + RUN - 1
            yield matched, first, last
            rest = (here < first) | (here > last)
        here, there = here[rest], there[rest]


def tagged_licenses(text: bytes) -> Iterator[tuple[str, int, int]]:
    """(license, first byte, end byte) of each license named in an SPDX tag; the first one's place includes the tag."""
    for tag in TAG.finditer(text):
        begin = tag.start()
        for name in TAGGED.finditer(text, text.index(b":", begin) + 1, tag.end()):
            if not name[1]:
                yield name[2].decode(), name.start(2) if begin is None else begin, name.end()
                begin = None


def places_in(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the ``hashes`` that are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(0, int)
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)


class NoticeIndex:
    """Notices by the words or runs of words that lead to them."""

    def __init__(self, notices: Iterable[tuple[str, str]]):
        self.names, self.notices, self.marked = [], [], []
        self.leads: dict[int, list[tuple[int, int]]] = defaultdict(list)
        runs = [np.zeros((3, 0), dtype=np.uint64)]
        for number, (name, text) in enumerate(notices):
            words = Words([text.encode()], ALPHANUMERIC)
            hashes, lengths = words.hashes.tolist(), words.ends - words.starts
            marked = [i for i, start in enumerate(words.starts.tolist()) if text.encode()[max(start - 1, 0):start] == b"{"]
            self.names.append(name)
            self.notices.append(hashes)
            self.marked.append({hashes[i] for i in marked})
            if len(hashes) > SHORT:
                found = run_hashes(words.hashes, RUN)
                runs.append(np.array([found, np.full(len(found), number, np.uint64), np.arange(len(found), dtype=np.uint64)]))
                continue
            # A match has a marked word, and one at least of any words that are more than may be missing.
            spare = int(len(hashes) * (1 - LEAST_COVERAGE) + 1e-9) + 1
            for i in sorted(marked or range(len(hashes)), key=lambda i: -lengths[i])[:1 if marked else spare]:
                self.leads[hashes[i]] += [(number, at) for at, word in enumerate(hashes) if word == hashes[i]]
        self.lead_words = np.array(sorted(self.leads), dtype=np.uint64)
        keys, numbers, places = np.concatenate(runs, axis=1)
        # Of equal runs in a text the last comes first, so that a rising chain takes one of them.
        order = np.lexsort((-places.astype(np.int64), numbers, keys))
        self.runs, self.run_notices, self.run_places = keys[order], numbers[order].astype(np.int64), places[order].astype(np.int64)

    def short_matches(self, words: Words, texts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, notice, words matched, first, last word) of the notices of up to SHORT words."""
        for place in places_in(self.lead_words, words.hashes).tolist():
            text = int(texts[place])
            for number, at in self.leads[int(words.hashes[place])]:
                notice = self.notices[number]
                a = max(int(words.bounds[text]), place - at - BAND)
                window = words.hashes[a:min(int(words.bounds[text + 1]), place - at + len(notice) + BAND)].tolist()
                if self.marked[number].issubset(window) and sum(map(set(window).__contains__, notice)) >= LEAST_COVERAGE * len(notice):
                    matched, low, high = align(notice, window)
                    if matched >= LEAST_COVERAGE * len(notice):
                        yield text, number, matched, a + low, a + high

    def long_matches(self, words: Words, texts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, notice, words matched, first, last word) of the longer notices."""
        runs = run_hashes(words.hashes, RUN)
        hits = places_in(self.runs, runs)
        hits = hits[texts[hits] == texts[hits + RUN - 1]]
        if not len(hits):
            return
        low, high = np.searchsorted(self.runs, runs[hits]), np.searchsorted(self.runs, runs[hits], "right")
        counts = high - low
        entries = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        here, there = np.repeat(hits, counts), self.run_places[entries]
        pairs = texts[here] * len(self.notices) + self.run_notices[entries]
        order = np.argsort(pairs, kind="stable")
        here, there, pairs = here[order], there[order], pairs[order]
        found, first = np.unique(pairs, return_index=True)
        for pair, a, b in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(pairs)]):
            text, number = divmod(pair, len(self.notices))
            needed = LEAST_COVERAGE * len(self.notices[number])
            if RUN * (b - a) >= needed:
                for match in copies(here[a:b], there[a:b], len(self.notices[number]), needed):
                    yield text, number, *match

    def search(self, encoded: list[bytes]) -> list[list[dict]]:
        """For each text its matches, the best one where several overlap."""
        words = Words(encoded, ALPHANUMERIC)
        texts = words.texts_of_words()
        offsets = np.cumsum([0, *(len(x) + 1 for x in encoded)]).tolist()
        matches: list[set[tuple]] = [set() for _ in encoded]
        for found in (self.short_matches(words, texts), self.long_matches(words, texts)):
            for text, number, matched, low, high in found:
                if self.marked[number].issubset(words.hashes[low:high + 1].tolist()):
                    matches[text].add((matched, matched / len(self.notices[number]), self.names[number], int(words.starts[low]) - offsets[text], int(words.ends[high]) - offsets[text]))
        out = []
        for text, found in zip(encoded, matches):
            for name, begin, end in tagged_licenses(text):
                found.add((len(Words([text[begin:end]], ALPHANUMERIC).hashes), 1.0, name, begin, end))
            taken: list[dict] = []
            for matched, coverage, name, begin, end in sorted(found, key=lambda m: (-m[0] * m[1], m[2], m[3])):
                if all(end <= x["first_byte"] or begin >= x["end_byte"] for x in taken):
                    taken.append({"license": name, "coverage": coverage, "words": matched, "first_byte": begin, "end_byte": end})
            out.append(sorted(taken, key=lambda x: x["first_byte"]))
        return out


MATCHES = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("words", pa.int32()), ("first_byte", pa.int32()), ("end_byte", pa.int32())]))


def scan_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with ``licenses``: for each notice found its license, share of its words, and place in the UTF-8 text.

    ``notices`` are (license, wording), as in known_notices(). A notice counts from LEAST_COVERAGE on. Repeats are all listed. Null and
    empty texts have none.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(known_notices() if notices is None else notices))

    @F.arrow_udf("array<struct<license: string, coverage: double, words: int, first_byte: int, end_byte: int>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([x for _, encoded in pieces(texts) for x in shared.value.search(encoded)], MATCHES)

    return docs.withColumn("licenses", search(F.coalesce("text", F.lit(""))))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """All documents with the license notices in them."""
    return scan_licenses(read_table(spark, source, "documents", ["doc_id", "text"])).select("doc_id", "licenses")
