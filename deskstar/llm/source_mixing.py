"""Interleaving of data sources so that every stretch of the result has their target weights."""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstar.llm.choose import small
from deskstar.llm.ranks import rank_within
from deskstar.session import materialize

#: Documents per block, and the exponent that turns sources' sizes into weights when none are given:
#: under 1, small sources come more often than their size says.
BLOCK, EVENNESS = 16, 0.5
#: Weights that have no smaller common measure are taken in this many parts of their sum.
PARTS = 10_000


def whole_weights(weights: list[float]) -> list[int]:
    """Weights as whole numbers in the same proportions, exactly where their sum allows it within
    ``PARTS``, else to the nearest part. Every source has one part at least."""
    exact = [Fraction(str(float(w))) for w in weights]
    scale = math.lcm(*[w.denominator for w in exact])
    parts = [int(w * scale) for w in exact]
    if sum(parts) > PARTS * math.gcd(*parts):
        parts = [max(1, round(w / sum(exact) * PARTS)) for w in exact]
    common = math.gcd(*parts)
    return [p // common for p in parts]


def cycle(parts: list[int]) -> list[np.ndarray]:
    """The slots of each source's blocks in one cycle of ``sum(parts)`` slots, by earliest deadline first.

    Block ``i`` of a source with share ``w`` may run from slot ``floor(i / w)`` and must have run by
    ``ceil((i + 1) / w)``, so at any slot ``t`` a source has had less than one block more or less than
    ``w * t``. At the end every source has had exactly its share, and the same cycle follows again.
    """
    total, had, order = sum(parts), [0] * len(parts), []
    waiting, ready = [(0, s) for s in range(len(parts))], []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(had[source] + 1) * total // parts[source]), source))
        _, source = heapq.heappop(ready)
        order.append(source)
        had[source] += 1
        if had[source] < parts[source]:
            heapq.heappush(waiting, (had[source] * total // parts[source], source))
    return np.split(np.argsort(order, kind="stable"), np.cumsum(parts)[:-1])


class Schedule:
    """Slots of all sources' blocks: cycles repeat until a source has no block left; from there on the
    others share its slots in proportion to their weights. Its size depends on the number of sources
    alone, and any block's slot is found in constant time."""

    def __init__(self, blocks: list[int], weights: list[float]):
        self.stretches: list[list[tuple]] = [[] for _ in blocks]  # of each source: first block, first slot, cycle length, slots
        left, start = list(blocks), 0
        while live := [s for s, n in enumerate(left) if n]:
            slots = cycle(whole_weights([weights[s] for s in live]))
            length = sum(map(len, slots))
            ends = [(left[s] - 1) // len(at) * length + int(at[(left[s] - 1) % len(at)]) + 1 for s, at in zip(live, slots)]
            end = min(ends)
            for s, at in zip(live, slots):
                self.stretches[s].append((blocks[s] - left[s], start, length, at))
                left[s] -= end // length * len(at) + int(np.searchsorted(at, end % length))
            start += end

    def slots(self, source: int, block: np.ndarray) -> np.ndarray:
        """The slots of blocks of a source, numbered from 0."""
        stretches = self.stretches[source]
        which = np.searchsorted([first for first, *_ in stretches], block, side="right") - 1
        out = np.empty(len(block), dtype=np.int64)
        for i in np.unique(which):
            first, start, length, at = stretches[i]
            turn, within = np.divmod(block[which == i] - first, len(at))
            out[which == i] = start + turn * length + at[within]
        return out


def mix_sources(docs: DataFrame, weights: dict | None = None, block: int = BLOCK) -> DataFrame:
    """Add ``position``: the place of every row, from 0 without gaps, in a sequence in which each
    source has its target weight.

    ``docs`` needs ``doc_id`` and ``source``, and is read more than once; other columns stay. Each
    source is cut into blocks of ``block`` documents by ``doc_id``. ``weights`` maps every source
    (None for rows without one) to a positive number; by default a source weighs its number of
    rows to the power ``EVENNESS``. No row is dropped or repeated, repeated rows included. The
    driver gets one count per source; the tasks work out the slots of their rows.
    """
    ranked = rank_within(docs, "source", [F.col("doc_id")], "_rank")
    rows = {r[0]: r[1] for r in docs.groupBy("source").count().collect()}
    weights = weights or {source: n ** EVENNESS for source, n in rows.items()}
    order = sorted(rows, key=lambda s: (s is None, s))
    blocks = [-(-rows[s] // block) for s in order]
    schedule, number_of = Schedule(blocks, [weights[s] for s in order]), {s: i for i, s in enumerate(order)}

    # A source's last block may be short; what comes after it moves up.
    short = sorted((int(schedule.slots(i, np.array([blocks[i] - 1]))[0]), -rows[s] % block) for i, s in enumerate(order))
    short_slots = np.array([s for s, _ in short], dtype=np.int64)
    missing = np.concatenate([[0], np.cumsum([m for _, m in short])]).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(schedule)

    @F.pandas_udf("long")
    def position(source: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.empty(len(rank), dtype=np.int64)
        codes, names = pd.factorize(source, use_na_sentinel=False)
        for code, name in enumerate(names):
            here = codes == code
            number, within = np.divmod(rank.to_numpy()[here], block)
            slot = shared.value.slots(number_of[None if pd.isna(name) else name], number)
            out[here] = slot * block + within - missing[np.searchsorted(short_slots, slot)]
        return pd.Series(out)

    return ranked.withColumn("position", position("source", "_rank")).drop("_rank")


def in_mixed_order(docs: DataFrame, weights: dict | None = None, block: int = BLOCK) -> DataFrame:
    """The rows of ``docs`` laid out as ``mix_sources`` places them, so that reading them in file order
    gives the mixture, with their ``position``. Rows that repeat a ``doc_id`` stay together; rows without one come first."""
    mixed = mix_sources(docs.select("doc_id", "source"), weights, block)
    places = materialize(mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.min("position").alias("position")), "places")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = places.agg(F.max("position")).first()[0] or 0
    part = F.floor(F.coalesce("position", F.lit(0)) * parts / (last + 1)).cast("int")
    placed = docs.join(small(places), F.col("doc_id") == F.col("_id"), "left")
    return placed.repartitionById(parts, part).sortWithinPartitions("position").drop("_id")
