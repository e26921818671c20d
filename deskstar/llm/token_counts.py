"""Token counts of byte-level BPE vocabularies, merged as ragged numpy arrays."""

from __future__ import annotations

import heapq
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct pre-tokens whose counts one Python worker remembers.
REMEMBERED = 1_000_000
#: Characters from which a pre-token is merged on its own.
LONG_WORD = 500

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: How byte-level vocabularies of this family split a text before merging.
PRE_TOKEN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
             rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies:
    printable Latin-1 characters for themselves, the other bytes by characters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class PairMerger:
    """Counts the symbols that are left of a text when no pair can be merged any more. Broadcast,
    one object serves all tasks of a Python worker, and ``known`` keeps its counts."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab = model["vocab"]
        self.first = np.array([vocab[s] for s in byte_symbols()], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.none = len(pairs)
        self.specials = sorted((t["content"] for t in definition.get("added_tokens", [])), key=len, reverse=True)
        self.known: dict[str, int] = {}

    def learn(self, texts: list[list[str]]) -> None:
        """Count the pre-tokens that are not known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [word for word in set().union(*texts) if word not in self.known]
        for i in range(0, len(new), 50_000):
            words = new[i:i + 50_000]
            short = [w for w in words if len(w) <= LONG_WORD]
            self.known.update(zip(short, self.count([w.encode() for w in short]).tolist()))
            self.known.update((w, self.count_long(w.encode())) for w in words if len(w) > LONG_WORD)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``none`` if they are never merged."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), self.none - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], self.none)

    def count_long(self, word: bytes) -> int:
        """Symbols left of one word of any length. Its pairs are listed by rank, so that a round touches
        only the pairs of the lowest rank and their neighbours."""
        symbols = self.first[np.frombuffer(word, dtype=np.uint8)]
        size = left = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        ranks, listed, waiting = np.full(size, self.none), {}, []

        def enlist(at: np.ndarray) -> None:
            at = at[after[at] < size]
            ranks[at] = self.rank(symbols[at], symbols[after[at]])
            at = at[ranks[at] < self.none]
            at = at[np.argsort(ranks[at], kind="stable")]
            for same in np.split(at, np.flatnonzero(np.diff(ranks[at])) + 1) if len(at) else []:
                rank = int(ranks[same[0]])
                if rank not in listed:
                    heapq.heappush(waiting, rank)
                listed.setdefault(rank, []).append(same)

        enlist(np.arange(size - 1))
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.unique(np.concatenate(listed.pop(rank)))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            # In a run such as "aaa" the pairs overlap: every other one, from the left, is merged.
            where, goes_on = np.arange(len(at)), np.append(False, after[at[:-1]] == at[1:])
            at = at[(where - np.maximum.accumulate(np.where(goes_on, 0, where))) % 2 == 0]
            gone = after[at]
            symbols[at], ranks[gone], ranks[at], after[at] = self.merged[rank], self.none, self.none, after[gone]
            inside = after[at] < size
            before[after[at][inside]] = at[inside]
            left -= len(at)
            enlist(np.unique(np.concatenate([at, before[at][before[at] >= 0]])))
        return left

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each word. All words are merged together: in every round, each word's
        pair of lowest rank is merged wherever it occurs in the word."""
        counts = np.array([len(w) for w in words], dtype=np.int64)
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            rank = np.where(word[:-1] == word[1:], self.rank(symbols[:-1], symbols[1:]), self.none)
            rank = np.append(rank, self.none)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            hit = (rank == lowest) & (lowest < self.none)
            # In a run such as "aaa" the pairs overlap: every other one, from the left, is merged.
            where = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), where, 0))
            hit &= (where - run) % 2 == 0
            symbols = np.where(hit, self.merged[np.minimum(rank, self.none - 1)], symbols)
            left = ~np.append(False, hit[:-1]) & (lowest < self.none)
            counts -= np.bincount(word[hit], minlength=len(counts))
            symbols, word = symbols[left], word[left]
        return counts


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Tokens of every whole text under a byte-level BPE vocabulary, as the tokenizer file's own
    library counts them without added special tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens), one row for
    each input row. A special token's string inside a text counts as one token. A NULL text is
    empty: 0 bytes, 0 tokens. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(PairMerger(json.load(f)))

    def count(batches):
        import regex

        merger = shared.value
        specials = regex.compile("|".join(map(regex.escape, merger.specials))) if merger.specials else None
        split = regex.compile(PRE_TOKEN).findall
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [t or "" for t in part.column("text").to_pylist()]
                found, n_special = [], []
                for text in texts:
                    if specials and specials.search(text):
                        between = specials.split(text)
                        found.append([w for piece in between for w in split(piece)])
                        n_special.append(len(between) - 1)
                    else:
                        found.append(split(text))
                        n_special.append(0)
                merger.learn(found)
                tokens = [sum(map(merger.known.__getitem__, words)) + n for words, n in zip(found, n_special)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
