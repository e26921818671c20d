"""Passages of texts that repeat the same words over and over, found exactly.

A run is a stretch of words with a smallest period that no neighbouring word extends. Every run has a
Lyndon root: a period of it that is smaller than all its own endings, for the order of words or for the
reversed order, and that no longer such word starts with. There are at most two candidates for each
word, so a text's runs are found in about linear time: suffix trees of the text and of its reversal tell
in constant time how far each candidate goes on to both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


class Endings:
    """The suffix tree of a list of numbers, for the longest common extension of two positions."""

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        self.text = [*symbols, -1]  # the end is smaller than every number
        self._build()
        self.leaves, gaps = self._tour(False)
        self.place = np.empty(self.size + 1, dtype=np.int64)
        self.place[self.leaves] = np.arange(self.size + 1)
        # Between two leaves, the tour passes the deepest node above both where it is shallowest. Only the
        # least depth from each leaf to the next is kept, and the minima of all stretches of 2, 4, 8... of them.
        self.minima = [np.array(gaps, dtype=np.int32)]
        while 2 << len(self.minima) - 1 <= len(gaps):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _build(self) -> None:
        """Ukkonen's construction: adds one number at a time to all endings at once."""
        text, whole = self.text, len(self.text)
        start, stop, after, link = [0], [0], [{}], [0]

        def add(first: int, last: int, children: dict | None) -> int:
            start.append(first)
            stop.append(last)
            after.append(children)
            link.append(0)
            return len(start) - 1

        node = edge = along = pending = 0
        for i, symbol in enumerate(text):
            pending += 1
            made = 0
            while pending:
                if not along:
                    edge = i
                below = after[node].get(text[edge])
                if below is None:
                    after[node][text[edge]] = add(i, whole, None)
                    link[made] = node
                    made = node
                else:
                    length = min(stop[below], i + 1) - start[below]
                    if along >= length:
                        edge, along, node = edge + length, along - length, below
                        continue
                    middle = start[below] + along
                    if text[middle] == symbol:
                        along += 1
                        link[made] = node
                        break
                    split = add(start[below], middle, {text[middle]: below})
                    after[node][text[edge]] = split
                    start[below] = middle
                    after[split][symbol] = add(i, whole, None)
                    link[made] = split
                    made = split
                pending -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - pending + 1
        self.start, self.stop, self.next = start, stop, after

    def _tour(self, turned: bool) -> tuple[list[int], list[int]]:
        """The endings in the order of a tour from leaf to leaf, and the least depth before each.
        ``turned`` reverses the order of the numbers; the end stays the smallest."""
        order = (lambda s: s if s < 0 else -s + len(self.text) * 2) if turned else None
        start, stop, after, whole = self.start, self.stop, self.next, len(self.text)
        leaves, gaps, low, open_nodes = [], [], 0, [(0, 0)]
        while open_nodes:
            node, above = open_nodes.pop()
            low = min(low, above)
            depth = above + stop[node] - start[node]
            if after[node] is None:
                leaves.append(whole - depth)
                gaps.append(low)
                low = whole
            else:
                children = after[node]
                open_nodes.extend((children[s], depth) for s in sorted(children, key=order, reverse=True))
        return leaves, gaps

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many numbers are equal from ``i`` and from ``j`` on, for pairs of different positions."""
        a, b = self.place[i], self.place[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return out

    def lyndon_roots(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the longest Lyndon word from each position on, in both orders: it
        reaches to the next ending that is smaller."""
        starts, lengths = [], []
        for leaves in (self.leaves, self._tour(True)[0]):
            place = [0] * (self.size + 1)
            for rank, leaf in enumerate(leaves):
                place[leaf] = rank
            smaller = [0] * self.size + [self.size]
            for i in range(self.size - 1, -1, -1):
                j = i + 1
                while place[j] > place[i]:
                    j = smaller[j]
                smaller[i] = j
            starts.append(np.arange(self.size))
            lengths.append(np.array(smaller[:-1], dtype=np.int64) - starts[-1])
        return np.concatenate(starts), np.concatenate(lengths)


def _stretches(words: np.ndarray, first: int = 0) -> list[tuple[int, np.ndarray]]:
    """Where runs can be: any three words in a row within a run occur three times in it or more, so a
    text is cut where they do not, and so are the pieces."""
    if len(words) < LEAST_WORDS:
        return []
    with np.errstate(over="ignore"):
        triples = words[:-2] * np.int64(1_000_003) ** 2 + words[1:-1] * np.int64(1_000_003) + words[2:]
    _, which, counts = np.unique(triples, return_inverse=True, return_counts=True)
    often = np.concatenate([[False], counts[which] >= 3, [False]])
    if often[1:-1].all():
        return [(first, words)]
    ends = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)
    return [found for a, b in ends.tolist() if b + 2 - a >= LEAST_WORDS for found in _stretches(words[a:b + 2], first + a)]


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a list of words, by start and then by period."""
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    found = set()
    for first, piece in _stretches(codes):
        piece = np.unique(piece, return_inverse=True)[1]
        ahead, back = Endings(piece.tolist()), Endings(piece[::-1].tolist())
        start, period = ahead.lyndon_roots()
        more = np.where(start + period < len(piece), ahead.common(start, np.minimum(start + period, len(piece))), 0)
        # The reversal holds the word before position i at len - i.
        less = np.where(start > 0, back.common(np.minimum(len(piece) - start, len(piece)), len(piece) - start - period), 0)
        length = less + period + more
        keep = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.update(zip((first + start - less)[keep].tolist(), length[keep].tolist(), period[keep].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    Words are separated by ASCII white space. ``runs`` is an array of ``start, length, period`` in words,
    by start and then by period; ``collapsed`` is the text with one space between words, in which each
    run is cut down to its first period. A NULL, empty or blank text has no words, no runs and an empty
    collapsed text. Repeated rows give repeated rows; other columns are not read.
    """
    def search(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes, runs, kept = [], [], []
                for text in part.column("text"):
                    words = (text.as_py() or b"").split()
                    found = runs_of(words)
                    if found:
                        change = np.zeros(len(words) + 1, dtype=np.int64)
                        for start, length, period in found:
                            change[start + period] += 1
                            change[start + length] -= 1
                        inside = np.cumsum(change)[:-1].tolist()
                    sizes.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    kept.append(b" ".join([w for w, n in zip(words, inside) if not n] if found else words))
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, kind),
                                                  pa.array(kept, pa.binary())], names=["doc_id", "n_words", "runs", "collapsed"])

    searched = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return searched.withColumn("collapsed", F.col("collapsed").cast("string"))
