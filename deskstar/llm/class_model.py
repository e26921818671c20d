"""A language model over word classes that the corpus itself decides.

Exchange clustering gives every word a class, so that the classes of neighbouring words predict each
other as well as possible. The probability of a word is that of its class after the class before it,
times the word's share of its class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstar.session import materialize

#: Word classes, and rounds of exchanges in which half of the frequent words may move.
CLASSES, ROUNDS = 64, 10
#: Words with at least this share of all tokens are frequent, so there cannot be more than its inverse.
FREQUENT_SHARE = 1 / 131_072
#: Tokens that are looked up together.
BLOCK = 1 << 20
#: Transitions that the overall class frequencies are worth.
PRIOR = 20.0
#: The end of a text, which is no word.
END = b""

_BLOCKS = "doc_id array<long>, train array<boolean>, size array<int>, codes binary, rare array<binary>"
_TEXTS = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, words_score double, classes binary"


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, with A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def _pack(codes: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: as most are small, this compresses well."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts."""
    def count(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                seen = Counter()
                for text in batch.column("text").slice(at, 500):
                    seen.update(tokens(text.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(docs: DataFrame, frequent: list[bytes]) -> DataFrame:
    """Texts as numbers, in blocks of about ``BLOCK`` tokens: frequent words have the same number
    everywhere, the others (``rare``) are numbered after them in each block."""
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(frequent)})

    def encode(batches):
        def block():
            rows = [pa.array([x], kind) for x, kind in zip(
                (ids, train, [len(c) for c in codes], _pack(np.concatenate(codes)), list(numbers)[len(shared.value):]),
                (pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary())))]
            return pa.RecordBatch.from_arrays(rows, names=["doc_id", "train", "size", "codes", "rare"])

        numbers, ids, train, codes, held = _Numbers(shared.value), [], [], [], 0
        for batch in batches:
            for doc_id, trains, text in zip(*[batch.column(c) for c in ("doc_id", "train", "text")]):
                words = tokens(text.as_py())
                codes.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
                ids.append(doc_id.as_py())
                train.append(trains.as_py())
                held += len(words)
                if held >= BLOCK:
                    yield block()
                    numbers, ids, train, codes, held = _Numbers(shared.value), [], [], [], 0
        if ids:
            yield block()

    return docs.mapInArrow(encode, _BLOCKS).withColumn("block", F.monotonically_increasing_id())


def _rows(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Scalar]]:
    return ({name: column[i] for name, column in zip(batch.schema.names, batch.columns)} for i in range(batch.num_rows))


def _numbers(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block, the number of each token, the number before it, and where the training tokens are.
    Every text begins after an end."""
    codes = _unpack(row["codes"])
    return codes, np.append(np.int32(0), codes[:-1]), np.flatnonzero(np.repeat(row["train"].as_py(), row["size"].values.to_numpy()))


def _neighbours(blocks: DataFrame, n_frequent: int) -> DataFrame:
    """For every frequent word the frequent words after and before it, with counts: one row a word."""
    def count(batches):
        for batch in batches:
            for row in _rows(batch):
                codes, before, at = _numbers(row)
                at = at[(before[at] < n_frequent) & (codes[at] < n_frequent)]
                pairs, n = np.unique(before[at].astype(np.int64) * n_frequent + codes[at], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs // n_frequent), pa.array(pairs % n_frequent), pa.array(n)], names=["a", "b", "n"])

    pairs = blocks.select("train", "size", "codes").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.lit(True).alias("after")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.lit(False).alias("after")))
    listed = lambda value, after: F.collect_list(F.when(F.col("after") == after, F.col(value)))
    return pairs.select("n", F.inline(sides)).groupBy("word").agg(
        listed("other", True).alias("after"), listed("n", True).alias("after_n"),
        listed("other", False).alias("before"), listed("n", False).alias("before_n"))


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(table: np.ndarray, own: int, after: np.ndarray, before: np.ndarray, twice: float) -> int:
    """The class that makes the texts most likely if a word moves there from class ``own``.

    ``table`` counts neighbouring classes, ``after`` and ``before`` the classes of the other words next
    to this one, and ``twice`` how often the word follows itself. The change of the log likelihood is exact.
    """
    rest = table.copy()
    rest[own] -= after
    rest[:, own] -= before
    rest[own, own] -= twice
    # The neighbours stay where they are, so their pairs with the word count for their own classes again.
    here, first, second = np.diag(rest), rest.sum(axis=1) + before, rest.sum(axis=0) + after
    known = _x_log_x(rest)
    gain = (_x_log_x(rest + after) - known).sum(axis=1) + (_x_log_x(rest + before[:, None]) - known).sum(axis=0)
    gain += _x_log_x(here + after + before + twice) - _x_log_x(here + after) - _x_log_x(here + before) + _x_log_x(here)
    gain -= _x_log_x(first + after.sum() + twice) - _x_log_x(first) + _x_log_x(second + before.sum() + twice) - _x_log_x(second)
    return own if gain[own] >= gain.max() - 1e-6 else int(np.argmax(gain))


def exchange(neighbours: DataFrame, n_words: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the frequent words, and the table of neighbouring classes.

    ``neighbours`` has one row a word (numbered by frequency) and is stored. In every round the tasks
    look for the best class of half of the words, all others staying where they are; only the words'
    new classes and the sums of each task's class pairs reach the driver.
    """
    classed = np.arange(n_words) % classes

    def class_pairs() -> np.ndarray:
        def add(batches):
            table = np.zeros(classes * classes, dtype=np.int64)
            for batch in batches:
                for word, after, n in zip(*[batch.column(c) for c in ("word", "after", "after_n")]):
                    others = classed[after.values.to_numpy()]
                    table += np.bincount(classed[word.as_py()] * classes + others, n.values.to_numpy(), len(table)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), pa.array(table)], names=["pair", "n"])
        sums = neighbours.select("word", "after", "after_n").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect()
        table = np.zeros(classes * classes)
        for pair, n in sums:
            table[pair] = n
        return table.reshape(classes, classes)

    for turn in range(rounds):
        table = class_pairs()

        def move(batches):
            for batch in batches:
                words, best = [], []
                for word, *sides in zip(*[batch.column(c) for c in ("word", "after", "after_n", "before", "before_n")]):
                    word = word.as_py()
                    after, after_n, before, before_n = [s.values.to_numpy() for s in sides]
                    twice = float(after_n[after == word].sum())
                    counts = [np.bincount(classed[x], n, classes) for x, n in ((after, after_n), (before, before_n))]
                    for c in counts:
                        c[classed[word]] -= twice
                    words.append(word)
                    best.append(best_class(table, classed[word], *counts, twice))
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(best, pa.int64())], names=["word", "class"])

        moves = neighbours.where(F.pmod(F.xxhash64("word"), F.lit(2)) == turn % 2).mapInArrow(move, "word long, class long").collect()
        classed = classed.copy()
        for word, best in moves:
            classed[word] = best
    return classed, class_pairs()


def _log_transitions(table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log probability of each class (column) after each class (row), drawn towards the overall shares."""
    shares = (sizes + 1) / (sizes + 1).sum()
    return np.log10((table + PRIOR * shares) / (table.sum(axis=1, keepdims=True) + PRIOR))


def _place_rare(blocks: DataFrame, classed: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word, n, class`` of all other training words: the class that suits their neighbours best."""
    classes, n_frequent = len(table), len(classed)

    def occurrences(batches):
        """One row for each block and word, with the classes around each occurrence as 16-bit numbers."""
        known = np.append(classed, classes)  # the last class stands for rare neighbours
        for batch in batches:
            for row in _rows(batch):
                codes, before, at = _numbers(row)
                at = at[codes[at] >= n_frequent]
                at = at[np.argsort(codes[at], kind="stable")]
                around = known[np.minimum(before[at], n_frequent)] * (classes + 1) + known[np.minimum(codes[at + 1], n_frequent)]
                words, starts = np.unique(codes[at], return_index=True)
                ends = pa.py_buffer(np.append(starts, len(at)).astype(np.int32) * 2)
                packed = pa.Array.from_buffers(pa.binary(), len(words), [None, ends, pa.py_buffer(around.astype(np.uint16))])
                yield pa.RecordBatch.from_arrays([row["rare"].values.take(pa.array(words - n_frequent)), packed], names=["word", "around"])

    sizes = table.sum(axis=0)
    logs = _log_transitions(table, sizes)
    enter, leave = np.vstack([logs, np.zeros(classes)]), np.vstack([logs.T, np.zeros(classes)])
    fit = (enter[:, None] + leave[None] - np.log10(sizes + 1)).reshape(-1, classes).astype(np.float32)

    def choose(batches):
        """Words come sorted; the last word of a batch may go on in the next one."""
        def placed(words, n, sums):
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n), pa.array(sums.argmax(axis=1))], names=["word", "n", "class"])

        last, last_n, last_sum = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            runs, near = pa.compute.run_end_encode(batch.column("word")), pa.compute.binary_length(batch.column("around")).to_numpy() // 2
            words, starts = runs.values.to_pylist(), np.append(0, runs.run_ends.to_numpy()[:-1])
            around = np.frombuffer(b"".join(batch.column("around").to_pylist()), dtype=np.uint16)
            n = np.add.reduceat(near.astype(np.int64), starts)
            sums = np.add.reduceat(fit[around], np.cumsum(n) - n, dtype=np.float64)
            if words[0] == last:
                n[0] += last_n[0]
                sums[0] += last_sum[0]
            elif last is not None:
                yield placed([last], last_n, last_sum)
            last, last_n, last_sum = words[-1], n[-1:], sums[-1:]
            yield placed(words[:-1], n[:-1], sums[:-1])
        if last is not None:
            yield placed([last], last_n, last_sum)

    found = blocks.select("train", "size", "codes", "rare").mapInArrow(occurrences, "word binary, around binary")
    return found.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word binary, n long, class long")


def score_texts(docs: DataFrame, train: Column, classes: int = CLASSES, rounds: int = ROUNDS) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id, text``) by a class model of those where ``train`` holds.

    Returns ``doc_id, train, n_tokens, n_known, train_tokens, base_score, score``, one row for each input
    row. Tokens are the words and the end of the text; ``n_known`` of them occur in training texts.
    ``score`` is the text's log10 probability under the class model, ``base_score`` under single words
    with one added to every count. All words that training texts lack count as one word, as likely as new
    words were there. A NULL text is empty; where ``train`` is NULL a text doesn't train; without any
    training text every word is new. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(train, F.lit(False)).alias("train"), F.col("text").cast("binary").alias("text"))
    counts = materialize(word_counts(texts.where("train")), "word_counts")
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    common = counts.where((F.col("n") >= total * FREQUENT_SHARE) & (F.col("word") != END)).collect()
    common = sorted(((r["n"], bytes(r["word"])) for r in common), reverse=True)
    frequent = [END, *(w for _, w in common)]
    blocks = materialize(_encode(texts, frequent), "blocks")

    classed, table = exchange(materialize(_neighbours(blocks, len(frequent)), "neighbours"), len(frequent), classes, rounds)
    rare = materialize(_place_rare(blocks, classed, table), "rare_words")
    n_ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent_n = np.array([n_ends, *(n for n, _ in common)], dtype=np.int64)
    sizes = np.bincount(classed, frequent_n, classes)
    for c, n in rare.groupBy("class").agg(F.sum("n")).collect():
        sizes[c] += n
    new = (once + 1) / (total + 2)

    def look_up(batches):
        for batch in batches:
            for row in _rows(batch):
                codes, size = _unpack(row["codes"]), row["size"].values.to_numpy()
                n = np.append(frequent_n, np.zeros(row["n_rare"].as_py(), dtype=np.int64))
                kind = np.append(classed, np.full(row["n_rare"].as_py(), classes))
                if row["known"].is_valid:
                    at, n_at, kind_at = [x.to_numpy() for x in row["known"].values.flatten()]
                    n[at + len(classed)], kind[at + len(classed)] = n_at, kind_at
                kind[n == 0] = classes
                base = np.log10((n + 1) / (total + distinct + 1))
                share = np.where(n > 0, np.log10((1 - new) * np.maximum(n, 1) / np.append(sizes, 1)[kind].clip(1)), np.log10(new))
                ends = np.cumsum(size)
                starts = ends - size
                per_text = [np.add.reduceat(x[codes], starts) for x in ((n > 0).astype(np.int64), base, share)]
                kinds = kind.astype(np.uint8)[codes]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_id"].values, row["train"].values, row["size"].values.cast(pa.int64()),
                     *map(pa.array, per_text), pa.array([kinds[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "train", "n_tokens", "n_known", "base_score", "words_score", "classes"])

    known = (blocks.select("block", F.posexplode("rare").alias("at", "word")).join(rare, "word")
             .groupBy("block").agg(F.collect_list(F.struct("at", "n", "class")).alias("known")))
    looked_up = materialize(blocks.withColumn("n_rare", F.size("rare")).drop("rare").join(known, "block", "left").drop("block")
                            .mapInArrow(look_up, _TEXTS), "texts_by_class")

    def count_pairs(batches):
        seen = np.zeros((classes + 1) ** 2, dtype=np.int64)
        for batch in batches:
            for text in batch.column("classes"):
                kinds = np.frombuffer(text.as_py(), dtype=np.uint8).astype(np.int64)
                seen += np.bincount(np.append(classed[0], kinds[:-1]) * (classes + 1) + kinds, minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["pair", "n"])

    pairs = np.zeros((classes + 1) ** 2)
    for pair, n in looked_up.where("train").select("classes").mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    # After a new word any class has its overall share, and a new word has the same odds after all classes.
    logs = np.zeros((classes + 1, classes + 1))
    logs[:, :-1] = _log_transitions(pairs.reshape(classes + 1, -1)[:, :-1], sizes)

    def add_transitions(batches):
        for batch in batches:
            kinds = [np.frombuffer(t.as_py(), dtype=np.uint8) for t in batch.column("classes")]
            moves = np.array([logs[np.append(classed[0], k[:-1]), k].sum() for k in kinds], dtype=np.float64)
            kept = [batch.column(c) for c in ("doc_id", "train", "n_tokens", "n_known", "base_score")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(batch.column("words_score").to_numpy() + moves)],
                                             names=["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    scored = looked_up.mapInArrow(add_transitions, "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
