"""Drawing the documents that resemble a target corpus, in proportion to how much they do."""

from __future__ import annotations

import math
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstar.llm.ranks import rank_within
from deskstar.session import materialize

#: Buckets that word sequences are hashed to, the longest sequence in words, the share of documents to
#: draw, the fewest words of a document that may be drawn, and the seed of the draw.
BUCKETS, LONGEST, SHARE, LEAST_WORDS, SEED = 10_000, 3, (5, 100), 20, 42
#: Random keys that split what is left in each round of the selection.
PIVOTS = 15

#: Lower-cases A-Z and blanks every other ASCII character but digits and letters.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def feature_buckets(text: bytes | None, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of every run of 1 to ``longest`` words."""
    words = (text or b"").translate(_PLAIN).split()
    following = [b" " + w for w in words]
    sums = [list(map(crc32, words))]
    for size in range(1, min(longest, len(words))):
        sums.append(list(map(crc32, following[size:], sums[-1])))  # a checksum goes on from that of the words before
    return len(words), np.fromiter(chain(*sums), dtype=np.uint32, count=sum(map(len, sums))) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts (column ``text``). Each task adds up its own texts."""
    def count(batches):
        seen = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                seen += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: its log frequency in the target over that in
    all documents, smoothed by one, in whole thousandths."""
    size, all_docs, all_target = len(docs), float(docs.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_docs + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(docs.tolist(), target.tolist())], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a document in every run with this seed."""
    unit = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(unit)))


def kth_key(rows: DataFrame, key: Column, k: int, pivots: int = PIVOTS):
    """The ``k``-th smallest key of ``rows``, counted from 1, by a distributed quickselect.

    Keys are structs that differ from each other. Every round takes random keys of what is left as
    pivots, counts the rows before and at each of them exactly, and goes on between the two pivots that
    enclose the ``k``-th, so the driver never holds more than the pivots. Pass a stored table.
    """
    keys, left, turn = rows.select(key.alias("key")), k, 0
    kind = keys.schema["key"].dataType
    literal = lambda p: F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(p, kind)])
    while True:
        turn += 1
        drawn = sorted(tuple(r["key"]) for r in keys.orderBy(F.xxhash64(F.lit(turn), "key")).limit(pivots).collect())
        counts = keys.agg(*[F.count_if(F.col("key") < literal(p)) for p in drawn], *[F.count_if(F.col("key") == literal(p)) for p in drawn]).first()
        before, at = counts[:len(drawn)], counts[len(drawn):]
        for p, n, same in zip(drawn, before, at):
            if n < left <= n + same:
                return p
        low = max((i for i, n in enumerate(before) if n < left), default=None)
        high = min((i for i, n in enumerate(before) if n >= left), default=None)
        if high is not None:
            keys = keys.where(F.col("key") < literal(drawn[high]))
        if low is not None:
            keys, left = keys.where(F.col("key") > literal(drawn[low])), left - before[low] - at[low]


def draw_like_target(docs: DataFrame, target: DataFrame, share: tuple[int, int] = SHARE, least_words: int = LEAST_WORDS,
                     seed: int = SEED) -> DataFrame:
    """Draw documents without replacement, with odds that grow with their likeness to ``target``.

    ``docs`` needs ``doc_id, text``, ``target`` a ``text``; other columns are not read. Returns
    ``doc_id, n_words, n_features, weight, score, rank``, one row for each input row: ``weight`` sums the
    gains of all its features, ``score`` adds noise to it, and the highest scores are drawn: ``share`` (a
    fraction) of the documents of ``least_words`` words or more, with ranks from 1. Ties go to the smaller
    id, and among repeated rows to any. Others have no rank. A NULL or empty text has no features and
    weight 0; a row without an id has no score and is never drawn. Both tables may be empty.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches):
        for batch in batches:
            words, features, weights = [], [], []
            for text in batch.column("text"):
                n, found = feature_buckets(text.as_py(), len(gains))
                words.append(n)
                features.append(len(found))
                weights.append(int(gains[found].sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (words, features, weights)]],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
                         .withColumn("row", F.monotonically_increasing_id()), "weights")

    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    draws = share[0] * scored.where(able).count() // share[1]
    undrawn = F.lit(None).cast("long")
    if not draws:
        return scored.withColumn("rank", undrawn).drop("row")
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id"), F.col("row"))
    last = kth_key(scored.where(able), key, draws)
    drawn = able & (key <= F.struct(*[F.lit(v).cast("long").alias(n) for v, n in zip(last, ("score", "doc_id", "row"))]))
    winners = rank_within(scored.where(drawn).withColumn("all", F.lit(0)), "all", [F.desc("score"), F.col("doc_id"), F.col("row")])
    return (winners.withColumn("rank", F.col("rank") + 1).drop("all")
            .unionByName(scored.where(~drawn).withColumn("rank", undrawn)).drop("row"))
