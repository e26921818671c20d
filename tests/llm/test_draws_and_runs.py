"""Draws by likeness to a target, and runs of repeated words, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskstar.llm import periodic_runs, queries, target_draw


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    grams = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), Counter(zlib.crc32(g.encode()) % 10_000 for g in grams)


def drawn(docs, target):
    """``doc_id: (n_features, weight, score, rank)`` by the definition."""
    found = {i: features(t) for i, t in docs}
    s, t = sum((f for _, f in found.values()), Counter()), sum((features(x)[1] for x in target), Counter())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    rows = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in f.items())
        rows[i] = (f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(able[:len(able) * 5 // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def test_draw_equals_its_definition(spark):
    pick = random.Random(11)
    texts = [" ".join(pick.choice(["shop", "Lamp", "ÄRGER", "été", "x1", "a-b", "\x85", "the\n", "big"]) for _ in range(pick.randint(0, 60)))
             for _ in range(3000)] + [None, "", " ", "word " * 30_000]
    target = ["the big lamp x1", None, "", "shop the lamp"]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int, row int").repartition(7)
    got = target_draw.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == drawn(list(enumerate(texts)), target)


def test_draw_of_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, "shop " * 30)] * 400 + [(None, "shop " * 30)] * 100 + [(2, "lamp " * 30)] * 100
    docs, none = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    got = target_draw.draw_like_target(docs, none).collect()
    assert len(got) == 600 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 26))
    assert all(r["rank"] is None and r.score is None for r in got if r.doc_id is None)
    assert target_draw.draw_like_target(none, docs).count() == 0


def test_quickselect_finds_every_key(spark):
    pick = random.Random(12)
    values = [(pick.randint(0, 20), i) for i in range(500)]
    rows = spark.createDataFrame(values, "a long, b long")
    for k in (1, 2, 250, 499, 500):
        assert target_draw.kth_key(rows, F.struct("a", "b"), k, pivots=3) == sorted(values)[k - 1]


def brute_runs(words):
    found = set()
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i:j + p]
            if len(run) >= max(6, 4 * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.add((i, len(run), p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(pick):
    words = []
    for _ in range(pick.randint(0, 6)):
        base = [pick.choice("abcdefghijklmnop"[:pick.choice([1, 2, 3, 16])]) for _ in range(pick.randint(1, 9))]
        words += base * pick.randint(1, 6) + base[:pick.randint(0, len(base))]
    return words


def test_runs_equal_brute_force():
    pick = random.Random(13)
    for _ in range(3000):
        words = looping_words(pick)
        assert periodic_runs.runs_of(words) == brute_runs(words)


def test_long_texts_have_their_runs_found():
    pick = random.Random(14)
    loop = [pick.randrange(50) for _ in range(10)]
    assert periodic_runs.runs_of(loop * 10_000) == [(0, 100_000, 10)]
    assert periodic_runs.runs_of(list(range(300_000)) + [1] * 7) == [(300_000, 7, 1)]


@pytest.mark.parametrize("empty", [False, True])
def test_repeated_passages_of_documents(spark, empty):
    pick = random.Random(15)
    texts = [] if empty else ["  \n".join(looping_words(pick)) for _ in range(800)] + [None, "", " \t", "é é é é é é\xa0é é", "a b " * 5]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = queries.repeated_passages(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = brute_runs(words)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(r) == (r.doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                            digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                            digest(" ".join(w for i, w in enumerate(words) if i not in gone)))
