"""Document quality by weak supervision.

Simple rules each vote a document good or bad, or abstain. How far each rule can be trusted is
estimated from how the rules agree over the whole corpus, by expectation-maximisation without any
labelled document, and each document gets the probability that it is good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstar.session import materialize

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"

FEATURES = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 3-word window which the text has at least twice."""
    def in_repeated(windows: Column) -> Column:
        def covered(ordered: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
            repeated = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
            return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _bound(ordered, covered)).otherwise(0)

    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    return F.when(F.size(words) > 3, _bound(windows, in_repeated)).otherwise(0)


def text_features(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs; all are 0 for a NULL text.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines with a word that equal
    an earlier line, ``n_marks`` exclamation and question marks, ``n_symbols`` the characters
    ``#*$%&|<>``.
    """
    text = F.coalesce(text, F.lit(""))
    removed = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _bound(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeats")))
    of_lines = _bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dups")))
    return _bound(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda s: F.struct(*[
        c.cast("long").alias(name) for name, c in {
            "n_words": s["w"]["n"], "word_chars": F.char_length(text) - removed(_SPACE), "n_symbols": removed(_SYMBOLS),
            "n_dup_lines": s["l"]["dups"], "n_repeat_words": s["w"]["repeats"], "n_lines": s["l"]["n"],
            "n_upper": removed(r"\p{Lu}+"), "n_letters": removed(r"\p{L}+"), "n_marks": removed("[!?]+")}.items()]))


@dataclass(frozen=True)
class Voter:
    """A rule over the features: votes bad if ``bad`` holds, else good if ``good`` holds, else abstains."""

    name: str
    bad: str
    good: str


VOTERS = (
    Voter("length", "n_words < 50", "n_words >= 100"),
    Voter("symbols", "100 * n_symbols > 10 * word_chars", "100 * n_symbols <= word_chars"),
    Voter("symbol_words", "100 * n_symbols > 40 * n_words", "100 * n_symbols <= 5 * n_words"),
    Voter("shouting", "100 * n_upper > 30 * n_letters", "100 * n_upper <= 10 * n_letters"),
    Voter("marks", "100 * n_marks > 30 * n_words", "100 * n_marks <= 10 * n_words"),
    Voter("word_length", "word_chars > 15 * n_words or word_chars < 2 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
    Voter("letters", "100 * n_letters < 80 * word_chars", "100 * n_letters >= 90 * word_chars"),
    Voter("lines", "100 * n_dup_lines > 30 * n_lines", "n_dup_lines = 0"),
    Voter("repeats", "100 * n_repeat_words > 30 * n_words", "100 * n_repeat_words <= 10 * n_words"),
)


@dataclass(frozen=True)
class Trust:
    """The share of good documents, and for each voter the probability that its vote is right on
    good and on bad documents."""

    share: float
    right: tuple[tuple[float, float], ...]


def fit_trust(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> Trust:
    """Expectation-maximisation over counted vote patterns (1 good, -1 bad, 0 abstained).

    The first guess for a pattern is its share of good votes, and the estimates are smoothed by one
    right and one wrong vote, so any corpus, an empty one too, gives finite values.
    """
    k = len(patterns[0][0]) if patterns else 0
    # A single bad vote is a stronger sign than a good one, as most rules look for one kind of fault.
    belief = [(1 + v.count(1)) / (2 + v.count(1) + 4 * v.count(-1)) for v, _ in patterns]
    trust = Trust(0.5, ((0.5, 0.5),) * k)
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        share = (1 + sum(b * n for b, (_, n) in zip(belief, patterns))) / (2 + total)
        right = []
        for j in range(k):
            voted = [(v[j], b, n) for b, (v, n) in zip(belief, patterns) if v[j]]
            good = sum(b * n for _, b, n in voted)
            bad = sum((1 - b) * n for _, b, n in voted)
            right.append(((1 + sum(b * n for v, b, n in voted if v > 0)) / (2 + good),
                          (1 + sum((1 - b) * n for v, b, n in voted if v < 0)) / (2 + bad)))
        last, trust = trust, Trust(share, tuple(right))
        belief = [1 / (1 + math.exp(-max(-700, min(700, _log_odds(trust, v))))) for v, _ in patterns]
        if max([abs(a - b) for x, y in zip(last.right, right) for a, b in zip(x, y)], default=0) < 1e-9:
            break
    return trust


def _weights(trust: Trust) -> list[tuple[float, float]]:
    """Log odds that a good and a bad vote of each voter add."""
    return [(math.log(g / (1 - b)), math.log((1 - g) / b)) for g, b in trust.right]


def _log_odds(trust: Trust, votes: tuple[int, ...]) -> float:
    start = math.log(trust.share / (1 - trust.share))
    return start + sum(w[0] if v > 0 else w[1] for w, v in zip(_weights(trust), votes) if v)


def judge_quality(docs: DataFrame, voters: tuple[Voter, ...] = VOTERS, threshold: float = 0.5) -> DataFrame:
    """The features of every document, ``base_failed``, the ``probability`` that it is good and
    ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with over half of their words in repeated
    3-word windows; they are never kept, others if the probability reaches ``threshold``. A NULL or
    empty text has no words and fails. Returns ``doc_id`` and these columns, one row for each input
    row; other columns are not read. The driver gets one count for each pattern of votes, at most
    3 to the power of the number of voters.
    """
    counted = materialize(docs.select("doc_id", text_features(F.col("text")).alias("f")).select("doc_id", "f.*"), "text_features")
    vote = lambda v: F.when(F.expr(v.bad), -1).when(F.expr(v.good), 1).otherwise(0)
    votes = [f"vote_{v.name}" for v in voters]
    cast = counted.withColumns({name: vote(v) for name, v in zip(votes, voters)})
    trust = fit_trust(sorted((tuple(r[:-1]), r[-1]) for r in cast.groupBy(*votes).count().collect()))
    odds = F.lit(math.log(trust.share / (1 - trust.share)))
    for name, (good, bad) in zip(votes, _weights(trust)):
        odds = odds + F.when(F.col(name) > 0, good).when(F.col(name) < 0, bad).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (cast.withColumns({"base_failed": failed, "probability": 1 / (1 + F.exp(-odds))})
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold)))
