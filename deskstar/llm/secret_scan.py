"""Secrets in versioned texts, found once per content and rule version.

Each text is addressed by the hash of its content. A ledger remembers which contents were scanned
under which version of the rules; a run scans only pairs the ledger lacks, whatever the number of
paths and versions that hold the same content, and joins the findings back to all of them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstar.llm.spans import bound, matches, running
from deskstar.session import materialize, path_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if the capture of ``group`` has ``least`` characters or more.
    ``holds`` is a string that every match contains."""

    name: str
    pattern: str
    least: int = 1
    group: int = 0
    holds: str = ""


#: Rules in the order that breaks ties between findings with the same start.
RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]++)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]++", 20, holds="AKIA"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    Rule("github", r"(?<![A-Za-z0-9_])gh[opsur]_[A-Za-z0-9]{36,}+", holds="gh"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]*PRIVATE KEY-----)?",
         holds="PRIVATE KEY-----"),
)


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    """A name for exactly these rules: any change of a rule makes a new version."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def secrets_in(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Secrets of a text: an array of ``start, rank, end, kind, first_byte, last_byte`` by start and then by
    rule; ends are exclusive."""
    def found(rank: int, rule: Rule) -> Column:
        long_enough = lambda m: F.char_length(F.regexp_extract(m["value"], rule.pattern, rule.group)) >= rule.least
        hits = matches(text, rule.pattern, rule.holds)
        return F.transform(F.filter(hits, long_enough) if rule.least > 1 else hits, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(rule.name).alias("kind"),
            m["first_byte"].alias("first_byte"), m["last_byte"].alias("last_byte")))
    return F.sort_array(F.concat(*[found(i, r) for i, r in enumerate(rules)]))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of ``versions`` (``path, text``; one row per version of a path).

    Returns ``path, blob, findings``, one row for each input row; ``blob`` is the SHA-256 of the
    content and ``findings`` the array of ``secrets_in``. ``ledger`` is a folder that this function
    appends to and that later runs reuse. A NULL text is an empty one; repeated rows and contents
    are scanned once. A failed run leaves the ledger as it was.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    addressed = materialize(texts.select("path", F.sha2("text", 256).alias("blob")), "blobs")
    unseen = addressed.groupBy("blob").agg(F.min("path").alias("first_path"))
    kept = f"{ledger}/rules={version}"
    if path_exists(spark, kept):
        unseen = unseen.join(spark.read.parquet(kept).select("blob"), "blob", "left_anti")
    # One holder of each unseen content is scanned. The two hashes tell versions of a path apart.
    holders = unseen.withColumnRenamed("blob", "unseen_blob").hint("shuffle_hash")
    holds = F.col("path").eqNullSafe(F.col("first_path")) & (F.sha2("text", 256) == F.col("unseen_blob"))
    scanned = (texts.join(holders, holds)
               .select(F.col("unseen_blob").alias("blob"), secrets_in(F.col("text"), rules).alias("findings"))
               .dropDuplicates(["blob"]))
    scanned.write.mode("append").parquet(kept)
    found = spark.read.parquet(kept).where(F.size("findings") > 0)
    nothing = F.array().cast(found.schema["findings"].dataType)
    return (addressed.join(found, "blob", "left")
            .select("path", "blob", F.coalesce("findings", nothing).alias("findings")))


def redact(text: Column, findings: Column) -> Column:
    """The text with every finding replaced by ``[kind]``; of findings that overlap, the first
    stands for all."""
    def rebuilt(raw: Column, done: Column) -> Column:
        """``done`` tells up to which byte the findings before each one reach."""
        def piece(m: Column, i: Column) -> Column:
            gap = raw.substr(F.get(done, i).cast("int") + 1, (m["first_byte"] - F.get(done, i)).cast("int"))
            return F.when(m["first_byte"] >= F.get(done, i), F.concat(gap.cast("string"), F.lit("["), m["kind"], F.lit("]"))).otherwise("")
        last = F.greatest(F.get(done, F.size(done) - 1), F.element_at(findings, -1)["last_byte"]).cast("int")
        return F.concat(F.array_join(F.transform(findings, piece), ""), raw.substr(last + 1, F.octet_length(raw)).cast("string"))

    ends = F.transform(findings, lambda m: m["last_byte"])
    return F.when(F.size(findings) > 0, bound(text.cast("binary"), lambda raw: bound(
        running(ends, F.greatest), lambda done: rebuilt(raw, done)))).otherwise(text)
