"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import heapq
import json
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstar.llm.choose import small
from deskstar.llm.ranks import rank_within
from deskstar.session import materialize

#: Tokens per training sequence, and the id that closes every document.
WINDOW, END_ID = 4096, 2
#: Distinct words whose ids one Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Pieces that are packed together where sequences follow an order of the documents.
STRETCH = 4096

#: A comma or full stop that follows another mark is one token piece with it.
_JOINED_MARKS = re.compile(r"[,.] (?<=[^\w ][,.] |_[,.] )")
#: Words that are one token piece each in any normal form.
_LATIN = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, position long"


class _WordIds:
    """Token ids of texts, as little-endian 32-bit bytes, put together from those of their words.

    The tokenizer drops white space and never joins text across it, so each distinct word is
    encoded once. It also splits a word from punctuation and may ignore case. Plain words of
    letters are encoded together and told apart by the tokens that end a word. Broadcast, one
    object serves all tasks of a Python worker.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ignores_case = '"Lowercase"' in definition
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def words(self, text: str | None) -> list[str]:
        """Words of a text, in the spelling and with the splits that leave the fewest distinct ones."""
        text = (text or "").replace("\n", " ")
        if self.ignores_case and "<" not in text and "Σ" not in text:  # special tokens and the two small sigmas
            text = text.lower()
        if not _JOINED_MARKS.search(text):
            text = text.replace(", ", " , ").replace(". ", " . ")
        return text.split(" ")

    def encode(self, words: list[str]) -> None:
        together = [w for w in words if _LATIN.fullmatch(w)] if self.ends.any() else []
        for i in range(0, len(together), 2000):
            part = together[i:i + 2000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, dtype="<u4")
            cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()]
            data = ids.tobytes()
            self.known.update(zip(part, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        alone = [w for w in words if w not in self.known]
        for word, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are given as lists of words."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        self.encode([word for word in set().union(*texts) if word not in known])
        return [b"".join([known[word] for word in text]) for text in texts]


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenize each document, add the end id, and cut it every ``window`` ids.

    Returns ``doc_id, start, length, doc_tokens, ids``: a piece's first position in its document,
    its number of ids, the document's number of ids and the ids as little-endian unsigned 32-bit
    bytes, and ``position`` if ``docs`` has it. A NULL or empty text gives the end id alone; repeated
    rows give repeated pieces; other columns are not read. ``tokenizer_file`` must describe a tokenizer that
    drops white space and separates letters and digits from punctuation.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(_WordIds(f.read()))
    end = np.uint32(end_id).tobytes()

    def cut(batches):
        words = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [words.words(t) for t in part.column("text").to_pylist()]
                rows = []
                for doc, place, ids in zip(part.column("doc_id").to_pylist(), part.column("position").to_pylist(), words.ids(texts)):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc, s, min(window, n - s), n, ids[4 * s:4 * (s + window)], place) for s in range(0, n, window)]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "start", "length", "doc_tokens", "ids", "position"])

    position = F.col("position") if "position" in docs.columns else F.lit(None)
    pieces = docs.select(F.col("doc_id").cast("long"), "text", position.cast("long").alias("position")).mapInArrow(cut, _PIECES)
    return pieces if "position" in docs.columns else pieces.drop("position")


def place_lengths(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first packing of a histogram of piece lengths.

    Lengths are placed from the longest to the shortest, each into the packs with the most room
    left, or into new packs. Packs with the same contents are kept as one pattern with a count,
    so the work depends on the number of lengths, not of pieces.

    Returns ``(first piece, length, pieces per pack, first sequence, offset)``, where pieces are
    numbered in the order of their placement: from the longest to the shortest.
    """
    placed, rooms, patterns, piece, packs = [], [], {}, 0, 0

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in patterns:
                patterns[room] = []
                heapq.heappush(rooms, -room)
            patterns[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if rooms and -rooms[0] >= length:
                room = -rooms[0]
                first, count = patterns[room].pop()
                if not patterns[room]:
                    del patterns[room]
                    heapq.heappop(rooms)
            else:
                room, first, count = window, packs, -(-left // (window // length))
                packs += count
            each = room // length
            now = min(left, each * count)
            placed.append((piece, length, each, first, window - room))
            full, rest = divmod(now, each)
            keep(room - each * length, first, full)
            keep(room - rest * length, first + full, int(rest > 0))
            keep(room, first + full + (rest > 0), count - full - (rest > 0))
            piece, left = piece + now, left - now
    return placed


def _places(placed: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces by their number in the order of ``place_lengths``."""
    row = placed[np.searchsorted(placed[:, 0], piece, side="right") - 1]
    pack_no, slot = np.divmod(piece - row[:, 0], row[:, 2])
    return row[:, 3] + pack_no, row[:, 4] + slot * row[:, 1]


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign every piece a training sequence: adds ``sequence_id`` and ``offset`` (its first
    position there; pieces lie without gaps from 0).

    ``pieces`` needs ``doc_id, start, length`` with lengths from 1 to ``window``, and is read more
    than once, so pass a stored table; other columns are kept. Only the histogram of lengths, at
    most ``window`` rows, reaches the driver; pieces find their place by their rank in it.
    """
    ranked = rank_within(pieces.withColumn("_shortness", window - F.col("length")), "_shortness",
                         [F.col("doc_id"), F.col("start")], "_rank")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    table = np.array(place_lengths(histogram, window), dtype=np.int64).reshape(-1, 5)
    firsts, at = {}, 0
    for length in sorted(histogram, reverse=True):
        firsts[length], at = at, at + histogram[length]
    first_of = np.zeros(window + 1, dtype=np.int64)
    first_of[list(firsts)] = list(firsts.values())
    shared = pieces.sparkSession.sparkContext.broadcast((table, first_of))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        placed, first = shared.value
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), _places(placed, first[length.to_numpy()] + rank.to_numpy()))))

    return (ranked.withColumn("_place", place("length", "_rank"))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_shortness", "_rank", "_place"))


def pack_in_order(pieces: DataFrame, window: int = WINDOW, stretch: int = STRETCH) -> DataFrame:
    """Like ``pack``, with sequences that follow the pieces' ``position``.

    Every ``stretch`` pieces in that order are packed by themselves, so any run of sequences holds
    the documents of the same part of the order, in its mixture. Each stretch leaves one or a few
    sequences partly filled. ``pieces`` needs ``_piece, position, start, length``, with ``_piece``
    unique. Returns ``_piece, sequence_id, offset``.
    """
    ranked = rank_within(pieces.select("_piece", "position", "start", "length", F.lit(0).alias("_all")), "_all",
                         [F.col("position"), F.col("start"), F.col("_piece")], "_rank")

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_rank").sort_values("length", ascending=False, kind="stable")
        lengths, counts = np.unique(rows["length"], return_counts=True)
        placed = np.array(place_lengths(dict(zip(lengths.tolist(), counts.tolist())), window), dtype=np.int64)
        sequence, offset = _places(placed, np.arange(len(rows)))
        # Sequences are numbered in the order of their first pieces.
        opens = offset == 0
        number = np.empty(opens.sum(), dtype=np.int64)
        number[sequence[opens][np.argsort(rows["_rank"].to_numpy()[opens])]] = np.arange(len(number))
        return pd.DataFrame({"_piece": rows["_piece"], "_stretch": rows["_stretch"], "_number": number[sequence], "offset": offset})

    stretches = ranked.select("_piece", "length", "_rank", F.floor(F.col("_rank") / stretch).alias("_stretch")).groupBy("_stretch")
    placed = materialize(stretches.applyInPandas(place, "_piece long, _stretch long, _number long, offset long"), "stretches")
    sizes = sorted(tuple(r) for r in placed.groupBy("_stretch").agg(F.max("_number") + 1).collect())
    firsts = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    starts = pieces.sparkSession.createDataFrame([(s, first) for (s, _), first in zip(sizes, firsts)], "_stretch long, _first long")
    return placed.join(F.broadcast(starts), "_stretch").select("_piece", (F.col("_first") + F.col("_number")).alias("sequence_id"), "offset")


def packed_sequences(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Documents as packed pieces with their token ids: ``token_pieces`` followed by ``pack``, or by
    ``pack_in_order`` if ``docs`` has a ``position``.

    Pieces are packed without their ids, which join their places afterwards.
    """
    numbered = token_pieces(docs, tokenizer_file, window, end_id).withColumn("_piece", F.monotonically_increasing_id())
    stored = materialize(numbered, "token_pieces")
    if "position" in docs.columns:
        packed = pack_in_order(stored, window)
    else:
        packed = pack(stored.select("_piece", "doc_id", "start", "length"), window).select("_piece", "sequence_id", "offset")
    return stored.drop("position").join(small(materialize(packed, "places")), "_piece").drop("_piece")
