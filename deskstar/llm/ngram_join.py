"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold. The join
is size-aware. Small sets are joined through their subsets: two of them link exactly if they share
a subset of the size that their overlap needs, so whole groups link without comparing pairs. Large
sets meet in the inverted lists of their rarest n-grams, and what meets is compared. The size where
one way gives over to the other is chosen by the cost of both.

The result is the groups that links form, so pairs within a group that other links already joined
are never compared, however large the group is.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskstar.llm.choose import small
from deskstar.llm.components import connected_components
from deskstar.session import materialize

#: Words per n-gram, and the similarity that links, as a fraction of whole numbers.
WORDS, SIMILAR = 5, (4, 5)
#: Share of all n-grams that the first pass counts; it must be above 1 minus the similarity.
COUNTED_SHARE = 0.35
#: Largest set size that may be joined through subsets, and rounds of linking to one member per list.
MOST_SUBSET_SIZE, STAR_ROUNDS = 16, 1
#: Cost of a scanned list entry, which may lead to a comparison of two sets, in named subsets.
SCAN_COST = 8

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of a common public hash function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a text: ASCII letters lower-cased, words
    separated by ASCII white space. A text of fewer words has one n-gram, one without words none."""
    from xxhash import xxh3_64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    ids = np.fromiter(map(xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    n = min(words, len(ids))
    if not n:
        return ids
    grams = _mixed(ids[:len(ids) - n + 1] + np.uint64(n))
    for i in range(1, n):
        grams = _mixed(grams * np.uint64(0x9E3779B97F4A7C15) + ids[i:len(ids) - n + 1 + i])
    return np.unique(grams)


def _sets(docs: DataFrame, words: int, share: float) -> DataFrame:
    """``doc_id, n, h1, h2, grams``: each document's set size, a 128-bit name of its set, and those of
    its n-grams whose hash lies in the lowest ``share`` of all."""
    limit = np.uint64(min(int(share * 2 ** 64), 2 ** 64 - 1))

    def build(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [ngram_set(t.as_py(), words) for t in part.column("text")]
                name = lambda k: pa.array(np.array([_mixed(s * np.uint64(k)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64))
                kept = [s[:np.searchsorted(s, limit, side="right")].view(np.int64) for s in sets]
                offsets = np.cumsum([0] + [len(s) for s in kept]).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(kept)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                                  name(3), name(5), grams], names=["doc_id", "n", "h1", "h2", "grams"])

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, n long, h1 long, h2 long, grams array<long>")


def needed_overlap(a: int, b: int, similar: tuple[int, int] = SIMILAR) -> int:
    """Common n-grams that two sets of these sizes need to link."""
    p, q = similar
    return -(-p * (a + b) // (p + q))


def _subset_cost(n: int, most: int, similar: tuple[int, int]) -> int:
    p, q = similar
    return sum(comb(n, needed_overlap(n, m, similar)) for m in range(-(-p * n // q), min(most, q * n // p) + 1))


def _subset_links(sets: DataFrame, most: int, similar: tuple[int, int]) -> DataFrame:
    """Links between sets of up to ``most`` n-grams. A set names, for every size that a partner may
    have, each of its subsets of the size they must share. Who shares a name is linked: each to the
    smallest id of the other size, which joins them all without pairing them."""
    p, q = similar

    def name(batches):
        for batch in batches:
            names, docs, sides = [np.array([], dtype=np.int64)], [], []
            for doc, grams in zip(batch.column("doc_id").to_pylist(), batch.column("grams")):
                mixed = _mixed(np.array(grams.as_py(), dtype=np.int64).view(np.uint64) * np.uint64(7))
                n = len(mixed)
                for m in range(-(-p * n // q), min(most, q * n // p) + 1):
                    size = needed_overlap(n, m, similar)
                    if size > min(n, m):
                        continue
                    out = np.array(list(combinations(range(n), n - size)), dtype=np.int64).reshape(comb(n, size), n - size)
                    with np.errstate(over="ignore"):
                        subsets = mixed.sum(dtype=np.uint64) - mixed[out].sum(axis=1, dtype=np.uint64)
                        subsets = _mixed(subsets + np.uint64(min(n, m) * 1000 + max(n, m)))
                    names.append(subsets.view(np.int64))
                    docs += [doc] * len(subsets)
                    sides += [(n > m) - (n < m)] * len(subsets)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names), pa.int64()), pa.array(docs, pa.int64()),
                                              pa.array(sides, pa.int32())], names=["name", "doc", "side"])

    named = sets.where(F.col("n") <= most).select("doc_id", "grams").mapInArrow(name, "name long, doc long, side int")
    first = named.groupBy("name", F.col("side").alias("other")).agg(F.min("doc").alias("first"))
    return (named.join(first, (named["name"] == first["name"]) & (F.col("side") == -F.col("other")) & (F.col("doc") != F.col("first")))
            .select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct())


def _linked(pairs: DataFrame, sets: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """Those of the candidate pairs ``(a, b)`` whose sets are similar enough."""
    p, q = similar
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("grams").alias(f"grams_{name}"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where((p + q) * common >= p * (F.size("grams_a") + F.size("grams_b"))).select("a", "b")


def _lists(sets: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """Inverted lists of the n-grams by which a set can first meet a similar one: ``gram, doc, n, pos,
    df``. A set's n-grams are ordered from the rarest; two similar sets must have one in common
    before as many have passed as they may differ in."""
    p, q = similar
    grams = sets.select(F.col("doc_id").alias("doc"), "n", F.explode("grams").alias("gram"))
    df = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    shared = grams.join(df, "gram")
    of_doc = Window.partitionBy("doc")
    place = F.row_number().over(of_doc.orderBy("df", "gram"))
    ranked = shared.withColumns({"place": place, "shared": F.count("*").over(of_doc)})
    return (ranked.withColumn("pos", F.col("n") - F.col("shared") + F.col("place") - 1)
            .where(q * F.col("pos") <= (q - p) * F.col("n")).select("gram", "doc", "n", "pos", "df"))


def _with_groups(lists: DataFrame, links: DataFrame) -> DataFrame:
    groups = connected_components(links).select(F.col("id").alias("doc"), F.col("component").alias("group"))
    return lists.drop("group").join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))


def similar_groups(docs: DataFrame, words: int = WORDS, similar: tuple[int, int] = SIMILAR, share: float = COUNTED_SHARE,
                   subset_size: int | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row: the size of its n-gram set and the smallest
    id that links reach from it, its own included.

    A NULL text and a text without words have no n-grams and link with nothing, each other
    included. Rows that repeat a ``doc_id`` are one document if their texts are equal. Other
    columns are not read. ``docs`` is read twice: once for all documents, once for those that may
    have a partner.
    """
    p, q = similar
    every = materialize(_sets(docs, words, share), "sets")
    first = every.where("n > 0").groupBy("h1", "h2", "n").agg(F.min("doc_id").alias("first_id"))

    # An n-gram that only one set has counts against that set; too many rule out any partner.
    alone = (every.select("h1", F.explode("grams").alias("gram")).groupBy("gram")
             .agg(F.min("h1").alias("h1"), F.max("h1").alias("last")).where("h1 = last").groupBy("h1").agg(F.count("*").alias("alone")))
    open_sets = materialize(first.join(alone, "h1", "left").where(q * F.coalesce("alone", F.lit(0)) <= (q - p) * F.col("n"))
                            .select("first_id"), "open_sets")
    picked = small(open_sets.select(F.col("first_id").alias("doc_id")))
    sets = materialize(_sets(docs.join(picked, "doc_id", "left_semi"), words, 1.0).dropDuplicates(["doc_id"]), "open_sets")

    lists = materialize(_lists(sets, similar), "lists")
    most = _boundary(sets, lists, similar) if subset_size is None else subset_size
    links = materialize(_subset_links(sets, most, similar), "links")
    for _ in range(STAR_ROUNDS):
        lists = materialize(_with_groups(lists, links), "lists")
        centre = lists.groupBy("gram").agg(F.min(F.struct("group", "doc")).alias("centre"))
        star = (lists.join(centre, "gram").where(F.col("group") != F.col("centre.group"))
                .groupBy(F.col("doc").alias("a")).agg(F.min("centre.doc").alias("b")))
        links = links.unionByName(materialize(_linked(star, sets, similar), "links"))
    lists = materialize(_with_groups(lists, links), "lists")
    links = links.unionByName(_linked(_pairs_across(lists, most, similar), sets, similar))

    groups = connected_components(links)
    named = first.join(groups, F.col("first_id") == F.col("id"), "left").select(
        "h1", "h2", "n", F.coalesce("component", "first_id").alias("component_id"))
    return every.select("doc_id", "n", "h1", "h2").join(named, ["h1", "h2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _boundary(sets: DataFrame, lists: DataFrame, similar: tuple[int, int]) -> int:
    """The set size up to which naming subsets costs less than scanning lists."""
    few = F.col("n") <= MOST_SUBSET_SIZE
    n_sets = {r[0]: r[1] for r in sets.where(few).groupBy("n").count().collect()}
    scans = {r[0]: r[1] for r in lists.where(few).groupBy("n").agg(F.sum("df")).collect()}
    cost = lambda most: (sum(k * _subset_cost(n, most, similar) for n, k in n_sets.items() if n <= most)
                         + sum(SCAN_COST * k for n, k in scans.items() if n > most))
    return min(range(MOST_SUBSET_SIZE + 1), key=cost)


def _pairs_across(lists: DataFrame, most: int, similar: tuple[int, int]) -> DataFrame:
    """Candidate pairs of different groups that meet in a list early enough to be similar. Lists are
    first paired by group, so that members of one group never meet."""
    p, q = similar
    # What a group's members have at best decides whether any of them could be similar.
    at_best = (F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("pos")).alias("left"))
    x, y = (lists.groupBy("gram", "group").agg(*at_best).alias(name) for name in "xy")
    col = F.col
    met = (x.join(y, (col("x.gram") == col("y.gram")) & (col("x.group") < col("y.group"))
                  & (q * col("x.most") >= p * col("y.least")) & (q * col("y.most") >= p * col("x.least"))
                  & (F.greatest("x.most", "y.most") > most)
                  & ((p + q) * F.least("x.left", "y.left") >= p * (col("x.least") + col("y.least"))))
           .select("x.gram", "x.group", col("y.group").alias("other")))
    side = lambda name, group: lists.select("gram", F.col("group").alias(group), F.col("doc").alias(name),
                                            F.col("n").alias(f"n_{name}"), (F.col("n") - F.col("pos")).alias(f"left_{name}"))
    total = F.col("n_a") + F.col("n_b")
    return (met.join(side("a", "group"), ["gram", "group"]).join(side("b", "other"), ["gram", "other"])
            .where((F.greatest("n_a", "n_b") > most) & (q * F.least("n_a", "n_b") >= p * F.greatest("n_a", "n_b"))
                   & ((p + q) * F.least("left_a", "left_b") >= p * total))
            .select("a", "b").distinct())
