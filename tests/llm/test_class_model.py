"""The class model against counts and likelihoods in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from deskstar.llm import class_model


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def test_base_scores_equal_their_definition(spark):
    pick = random.Random(21)
    texts = [" ".join(pick.choice(["Shop", "shop", "lamp", "ÄR", "x\xa0y", "\n", str(pick.randint(0, 300))]) for _ in range(pick.randint(0, 40)))
             for _ in range(900)] + [None, "", "\t", "word " * 200_000]
    docs = spark.createDataFrame([(i, t, 0.0, 0) for i, t in enumerate(texts)], "doc_id long, text string, score double, block int").repartition(5)
    got = class_model.score_texts(docs, F.col("doc_id") % 3 != 0, classes=8, rounds=2).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in words_of(t))
    total = counts.total()
    assert len(got) == len(texts)
    for r in got:
        words = words_of(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def log_likelihood(pairs, classes):
    table, first, second = Counter(), Counter(), Counter()
    for (a, b), n in pairs.items():
        table[classes[a], classes[b]] += n
        first[classes[a]] += n
        second[classes[b]] += n
    return sum(sum(n * math.log(n) for n in x.values()) * sign for x, sign in ((table, 1), (first, -1), (second, -1)))


def test_a_word_moves_to_the_class_of_highest_likelihood():
    pick = random.Random(22)
    for _ in range(50):
        pairs = Counter((pick.randrange(12), pick.randrange(12)) for _ in range(200))
        classes, word = [pick.randrange(4) for _ in range(12)], pick.randrange(12)
        table, after, before = np.zeros((4, 4)), np.zeros(4), np.zeros(4)
        for (a, b), n in pairs.items():
            table[classes[a], classes[b]] += n
            after[classes[b]] += n * (a == word != b)
            before[classes[a]] += n * (b == word != a)
        best = class_model.best_class(table, classes[word], after, before, pairs[word, word])
        results = [log_likelihood(pairs, [*classes[:word], c, *classes[word + 1:]]) for c in range(4)]
        assert math.isclose(results[best], max(results), abs_tol=1e-5)


def test_classes_follow_the_grammar_of_the_texts(spark):
    # Made-up sentences of alternating kinds of words, the rarest of which occur twice.
    pick = random.Random(23)
    noun = lambda: f"n{int(pick.paretovariate(0.7)) % 400}"
    verb = lambda: f"v{int(pick.paretovariate(0.7)) % 400}"
    texts = [" ".join(w for _ in range(10) for w in (noun(), verb())) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = class_model.score_texts(docs, F.col("doc_id") % 5 != 0, classes=4).where("not train").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held[0] - held[1]) / held[2] > 0.9 * math.log10(2)  # the kind of the next word is known


def test_probabilities_of_different_texts_add_up_to_one_at_most(spark):
    words = [f"w{i}" for i in range(40)]
    texts = ["", "never seen", *words, *[" ".join(words[i:] + words[:i]) for i in range(40)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = class_model.score_texts(docs, F.col("doc_id") >= 42, classes=3, rounds=2)
    assert 0 < sum(10 ** r.score for r in got.collect()) <= 1
    assert class_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in class_model.score_texts(docs, F.lit(None).cast("boolean")).collect())
