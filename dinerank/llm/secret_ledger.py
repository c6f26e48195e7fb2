"""Secret scans that read every text once per version of the rules.

Versions of files are addressed by their content. A ledger on shared storage
records which contents were scanned under which rules; only unseen pairs are
scanned, and findings are joined back to every path that holds the content.
Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of hexadecimal digits is matched whole, so short runs need not be found first.
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Tokens with a fixed lead and private keys.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
SCANNED = "blob string, rules string"
FINDINGS = "blob string, rules string, kind string, kind_order int, start long, end long"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([tuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def blob_address(text: str) -> Column:
    """The SHA-256 of a text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, kind, kind_order, start, end): matches in ``blobs`` (blob, text), in code points.

    Matches of a rule are the leftmost that do not overlap. The text between
    them, and their own lengths, give their places.
    """

    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    found = [
        F.struct(F.lit(rule.kind).alias("kind"), F.lit(i).alias("kind_order"), F.lit(rule.least).alias("least"),
                 lengths(F.split("text", rule.pattern)).alias("gaps"),
                 lengths(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))).alias("sizes"),
                 lengths(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))).alias("group_sizes"))
        for i, rule in enumerate(rules)
    ]
    matches = blobs.select("blob", F.explode(F.array(*found)).alias("f")).where(F.size("f.sizes") > 0)
    matches = matches.select("blob", "f.kind", "f.kind_order", "f.least",
                             F.posexplode(F.arrays_zip("f.gaps", "f.sizes", "f.group_sizes")).alias("n", "m"))
    before = Window.partitionBy("blob", "kind_order").orderBy("n")
    end = F.sum(F.col("m.gaps") + F.coalesce("m.sizes", F.lit(0))).over(before)
    placed = matches.select("blob", "kind", "kind_order", (end - F.col("m.sizes")).alias("start"), end.alias("end"),
                            (F.col("m.group_sizes") >= F.col("least")).alias("counts"))
    return placed.where("counts").drop("counts")


def _ledger_table(spark: SparkSession, ledger: str, name: str, schema: str) -> DataFrame:
    """A table of the ledger; empty before the first scan."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{ledger}/{name}")
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(schema).parquet(f"{ledger}/{name}") if exists else spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path_column: str = "path",
                  text_column: str = "text") -> DataFrame:
    """Scans what the ledger has not seen and returns the findings of every path.

    One row per row of ``versions``: (path, blob, spans), spans being an array of
    (start, kind_order, kind, end) in order of start and rule, empty without
    findings. Equal texts are scanned once, whatever their paths. Findings
    are written before the texts are entered as scanned, so a run that breaks off
    leaves nothing out; the next one scans again and repeated findings are merged.
    Null texts count as empty. An empty table gives no rows.
    """
    spark = versions.sparkSession
    version = rules_version(rules)
    addressed = versions.select(F.col(path_column).alias("path"), blob_address(text_column).alias("blob"))
    seen = _ledger_table(spark, ledger, "scanned", SCANNED).where(F.col("rules") == version)
    texts = versions.select(blob_address(text_column).alias("blob"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    unseen = addressed.select("blob").distinct().join(seen, "blob", "left_anti")
    found = find_secrets(texts.join(seen, "blob", "left_anti").dropDuplicates(["blob"]), rules)
    found.select("blob", F.lit(version).alias("rules"), "kind", "kind_order", "start", "end").write.mode("append").parquet(
        f"{ledger}/findings")
    unseen.select("blob", F.lit(version).alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")
    findings = _ledger_table(spark, ledger, "findings", FINDINGS).where(F.col("rules") == version)
    spans = findings.groupBy("blob").agg(
        F.sort_array(F.collect_set(F.struct("start", "kind_order", "kind", "end"))).alias("spans"))
    return addressed.join(spans, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s["end"])), ",")
