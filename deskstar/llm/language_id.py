"""Language identification by words first, with character n-grams for words never seen."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents per language that the model is fitted on (about as many, chosen by a hash of the
#: id; all of a language with fewer), and the longest character n-gram. Every word of them is learned.
SAMPLE_ROWS, LONGEST_GRAM = 4_000, 4
#: Added to every count, so that a word unknown to one language does not rule it out.
SMOOTHING = 0.5
#: Distinct words whose scores one Python worker remembers.
REMEMBERED = 1_000_000


class BackoffModel:
    """Log frequencies per language of words and of character n-grams. Broadcast, one object serves
    all tasks of a Python worker and remembers the scores of the words it met."""

    def __init__(self, counts: pd.DataFrame, longest: int = LONGEST_GRAM):
        """``counts`` has ``lang, size, token, n``: words have size 0, n-grams their length."""
        codes, languages = pd.factorize(counts["lang"], sort=True)
        self.languages = list(languages)
        self.row_in, self.logs = [], []
        for size in range(longest + 1):
            here = (counts["size"] == size).to_numpy()
            tokens, names = pd.factorize(counts["token"][here])
            seen = np.full((len(names), len(languages)), SMOOTHING)
            np.add.at(seen, (tokens, codes[here]), counts["n"].to_numpy()[here])
            self.row_in.append({name: i for i, name in enumerate(names)})
            self.logs.append(np.log(seen / seen.sum(axis=0)).astype(np.float32))
        self.row_of: dict[str, int] = {}
        self.rows = np.zeros((1024, len(languages)), dtype=np.float32)

    def score(self, word: str) -> np.ndarray:
        """Log frequency of a word per language; for an unseen word the mean over its longest known
        n-grams, and zeros if it has none."""
        if word in self.row_in[0]:
            return self.logs[0][self.row_in[0][word]]
        padded = f" {word} "
        for size in range(len(self.logs) - 1, 0, -1):
            grams = self.row_in[size]
            known = [grams[g] for g in (padded[i:i + size] for i in range(len(padded) - size + 1)) if g in grams]
            if known:
                return self.logs[size][known].mean(axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)

    def log_odds(self, words: list[str]) -> np.ndarray:
        """Sum of the words' scores."""
        if len(self.row_of) > REMEMBERED:
            self.row_of.clear()
        for word in set(words):
            if word in self.row_of:
                continue
            row = self.row_of[word] = len(self.row_of)
            if row == len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[row] = self.score(word)
        rows = np.fromiter(map(self.row_of.__getitem__, words), dtype=np.int64, count=len(words))
        return self.rows[rows].sum(axis=0, dtype=np.float64)


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, longest: int = LONGEST_GRAM) -> BackoffModel:
    """Fit the model on documents with ``doc_id, text, lang``; rows with a NULL text or language
    teach nothing. A language with at most ``sample_rows`` documents is used whole, however large the
    table is. Words and n-grams are counted by the tasks; only the sample's counts reach the driver."""
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    share = F.least(F.lit(1.0), sample_rows / F.count("*")) * (1 << 40)
    shares = usable.groupBy("lang").agg(share.alias("share"))
    sample = usable.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("share"))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    words = sample.select("lang", word).groupBy("lang", "word").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    gram = lambda size: lambda i: F.struct(F.lit(size).alias("size"), F.substr(padded, i, F.lit(size)).alias("token"))
    grams = F.concat(F.array(F.struct(F.lit(0).alias("size"), F.col("word").alias("token"))), *[
        F.when(F.char_length(padded) >= size, F.transform(F.sequence(F.lit(1), F.char_length(padded) - size + 1), gram(size)))
        .otherwise(F.array().cast("array<struct<size:int,token:string>>")) for size in range(1, longest + 1)])
    counts = words.select("lang", "n", F.inline(grams)).groupBy("lang", "size", "token").agg(F.sum("n").alias("n"))
    return BackoffModel(counts.toArrow().to_pandas(), longest)


def identify_languages(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the probability of the predicted language among the known ones, equal at the
    start. A NULL text, a text without any letter and an empty model give ``und`` with score 0;
    ties go to the language that comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        import regex

        model, letters = shared.value, regex.compile(r"\p{L}+").findall
        for batch in batches:
            languages, sure = [], []
            for value in batch.column("text"):
                words = letters((value.as_py() or "").lower())
                if not words or not model.languages:
                    languages.append("und")
                    sure.append(0.0)
                    continue
                logs = model.log_odds(words)
                best = int(np.argmax(logs))
                languages.append(model.languages[best])
                sure.append(float(1 / np.exp(logs - logs[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()),
                                              pa.array(sure, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept out of training: one of ``folds`` parts by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds == fold
