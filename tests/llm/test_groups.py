"""Near duplicates, vector search, source mixing and reply threads against brute force."""

import random
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from deskstar.llm import ngram_join, source_mixing, vector_search
from deskstar.llm.reply_threads import link_replies


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicate_groups(spark):
    pick = random.Random(5)
    texts = [None, "", " ", "a", "A", "a b", "A  B", "b a", "É é\xa0x\x0by", "é é\xa0x y", "long " * 50_000 + "tail"]
    for _ in range(60):
        base = [pick.choice("abcdEFgh") + str(pick.randint(0, 30)) for _ in range(pick.choice([3, 5, 8, 10, 12, 14, 18, 40, 90]))]
        for _ in range(pick.randint(1, 10)):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
                copy[pick.randrange(len(copy))] = f"z{pick.randint(0, 9)}"
            texts.append(" ".join(copy + ["tail"] * pick.choice([0, 0, 1, 2])))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    expected = brute_groups(texts)
    for subset_size in (0, 12):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, subset_size=subset_size).collect()}
        assert got == expected


def test_nearest_vectors(spark):
    numbers = np.random.default_rng(6)
    rows = [(i, numbers.integers(-50, 50, 20).tolist()) for i in range(300)] + [(i, [7] * 20) for i in range(300, 400)]
    odd = [(None, [1] * 20), (1000, None), (1001, [None] * 20), (1002, []), (1003, [1, 2]), (1005, [3, 4])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = {}
    for r in vector_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    matrix = np.array([v for _, v in rows])
    for q in range(0, 400, 50):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        assert sorted(got.pop(q)) == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert not got


def test_comparing_many_pairs_copies_no_vectors():
    numbers = np.random.default_rng(8)
    for largest in (1000, 2 ** 27):  # scores under and over 2 ** 53
        ids = np.append(np.arange(400), np.arange(100))  # a hundred rows repeat
        vectors = numbers.integers(-largest, largest, (400, 256))[ids]
        search = vector_search._Best(ids[:100], vectors[:100], 3)
        tracemalloc.start()
        for at in range(0, 500, 250):
            search.look_at(ids[at:at + 250], vectors[at:at + 250])
        assert tracemalloc.get_traced_memory()[1] < 100 * 250 * 256
        tracemalloc.stop()
        for q in range(100):
            scores = vectors @ vectors[q]
            best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:3]
            assert search.found[search.found[:, 0] == q].tolist() == [[q, scores[i], ids[i]] for i in best]


def test_mixture_keeps_its_weights(spark):
    rows = [(i, "big" if i % 10 < 6 else "mid" if i % 10 < 9 else None) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"big": 0.5, "mid": 0.3, None: 0.2}
    mixed = source_mixing.mix_sources(docs, weights, block=4).orderBy("position").collect()
    assert [r.position for r in mixed] == list(range(5000)) and {r.doc_id for r in mixed} == set(range(5000))
    until_first_runs_out = int(500 / 0.2) // 4 * 4
    for source, weight in weights.items():
        had = np.cumsum([r.source == source for r in mixed[:until_first_runs_out]])[3::4] / 4
        assert np.abs(had - weight * np.arange(1, len(had) + 1)).max() < 1
    laid_out = [r.doc_id for r in source_mixing.in_mixed_order(docs, weights, block=4).collect()]
    assert laid_out == [r.doc_id for r in mixed]


def test_schedule_takes_the_earliest_deadline(spark):
    # The same rule slot by slot, without cycles, until the first source has no block left.
    pick = random.Random(8)
    for _ in range(40):
        parts = [pick.randint(1, 9) for _ in range(pick.randint(1, 6))]
        blocks, total = [pick.randint(0, 60) for _ in parts], sum(parts)
        schedule = source_mixing.Schedule(blocks, parts)
        slots = [schedule.slots(s, np.arange(n)).tolist() if n else [] for s, n in enumerate(blocks)]
        assert sorted(x for at in slots for x in at) == list(range(sum(blocks)))
        assert all(at == sorted(at) for at in slots)
        if all(blocks):
            had = [0] * len(parts)
            for slot in range(sum(blocks)):
                free = [(-(-(n + 1) * total // p), s) for s, (n, p) in enumerate(zip(had, parts)) if n * total // p <= slot]
                source = min(free)[1]
                assert slots[source][had[source]] == slot
                had[source] += 1
                if had[source] == blocks[source]:
                    break


def test_the_schedule_does_not_grow_with_the_blocks():
    weights = [n ** 0.5 for n in (9_000_000_000_000, 70_000_000_000, 12_345)]
    schedule = source_mixing.Schedule([9_000_000_000_000, 70_000_000_000, 12_345], weights)
    assert sum(len(at) for stretches in schedule.stretches for *_, at in stretches) <= 4 * source_mixing.PARTS
    assert int(schedule.slots(0, np.array([9_000_000_000_000 - 1]))[0]) == 9_070_000_012_345 - 1


def test_long_mixtures_keep_uneven_weights(spark):
    docs = spark.range(140_000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("string").alias("source"))
    mixed = source_mixing.mix_sources(docs, dict.fromkeys("0123456", 1.0), block=1).orderBy("position").toPandas()
    for source in "0123456":
        had = np.cumsum(mixed["source"] == source)
        assert np.abs(had - np.arange(1, len(had) + 1) / 7).max() < 1


def test_replies_are_linked_through_quotes(spark):
    # Made-up mail: two threads, one with a common first line, and a quote of nothing known.
    rows = [(1, "Is the shop open?"), (2, "Yes.\n\nAnn wrote:\n> Is the  SHOP open?"), (3, "Thanks\n\nBo wrote:\n> Yes.\n> > Is the shop open?"),
            (4, "Yes."), (5, "Good\n> Yes."), (6, "What?\n> never sent"), (7, None), (8, "")]
    got = {r.message_id: (r.conversation_id, r.position, r.parent_id, r.text, r.quote_levels)
           for r in link_replies(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got[2] == (1, 1, 1, "Yes.", 1) and got[3] == (1, 2, 2, "Thanks", 2)
    assert got[4][:3] == (4, 0, None) and got[5][2] == 4 and got[6][:3] == (6, 0, None) and got[7][3] == ""
    assert len(got) == len(rows)


def parents_of(spark, rows):
    return {r.message_id: r.parent_id for r in link_replies(spark.createDataFrame(rows, "message_id long, text string")).collect()}


def test_wrapped_introductions_are_removed(spark):
    # Made-up mail: the line before the quote is wrapped before its last word.
    rows = [(1, "Is the shop open?"), (2, "Yes.\n\nOn Monday, Ann <a@b.c>\nwrote:\n> Is the shop open?"), (3, "She never wrote:\nwhy?")]
    got = {r.message_id: (r.parent_id, r.text) for r in link_replies(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (None, "Is the shop open?"), 2: (1, "Yes."), 3: (None, "She never wrote:\nwhy?")}


def test_each_quoted_passage_finds_its_message(spark):
    # Made-up mail: one paragraph of several, answers between quotes, two quoted messages, and only deeper quotes known.
    rows = [(1, "The lamp is broken.\n\nIt was blue.\n\nBye"), (2, "Which one?\n> It was blue."), (3, "A second matter"),
            (4, "> The lamp is broken.\nSorry!\n\n> Bye\nBye"), (5, "Both\n> It was blue.\n\n> A second matter"),
            (6, "Late\n> lost\n> > lost too\n> > > Which one?"), (7, "Ann wrote:\n> Both\n>\n> Bo wrote:\n> > A second matter\nFine")]
    assert parents_of(spark, rows) == {1: None, 2: 1, 3: None, 4: 1, 5: 3, 6: 2, 7: 5}


def test_replies_follow_the_latest_message_of_a_name(spark):
    # Made-up mail: conversations that are copies of each other.
    rows = [row for i in range(0, 3000, 3) for row in ((i, "Hello"), (i + 1, "Hi\n> Hello"), (i + 2, "Thanks\n> Hi\n> > Hello"))]
    assert parents_of(spark, rows) == {i: i - 1 if i % 3 else None for i in range(3000)}
