"""The operators of this package applied to whole tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank.llm.fuzzy_lines import remove_similar_lines
from dinerank.llm.host_trust import UrlRule, judge_pages
from dinerank.llm.html_text import extract_text
from dinerank.llm.license_scan import scan_licences
from dinerank.llm.line_frequency import quality_verdicts
from dinerank.llm.middle_last import middle_last_digests
from dinerank.llm.near_duplicates import near_duplicates
from dinerank.llm.nearest_vectors import nearest_vectors as find_nearest
from dinerank.llm.packing import pack_documents
from dinerank.llm.periodic_runs import periodic_runs
from dinerank.llm.secret_ledger import BASE_RULES, scan_versions, span_text
from dinerank.llm.source_mix import mix_sources
from dinerank.llm.warc import archive_pages
from dinerank.plans.writes import run_folder

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return find_nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with source weights 3, 1 and 2 takes of every document."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(_table(spark, tables_dir, "documents")).drop("mark", "removed_places")


def documents_without_similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat another one."""
    return remove_similar_lines(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger."""
    found = scan_versions(_table(spark, tables_dir, "documents"), f"{run_folder(spark, 'secrets')}/ledger",
                          path_column="doc_id")
    counts = [(F.size("spans.kind") - F.size(F.array_remove("spans.kind", rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s.kind_order < len(BASE_RULES))
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, by URL rules and the trust of its host."""
    return judge_pages(_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of an archive of all pages, read back from it."""
    return archive_pages(_table(spark, tables_dir, "pages"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4,096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file())


def middle_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rewritten for learning to fill gaps, with digests of the output and the restored text."""
    return middle_last_digests(_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    found = scan_licences(_table(spark, tables_dir, "documents"))

    def joined(labels: str | Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
                        joined("places.label").alias("base_labels"), joined("labels").alias("labels"), "score", "openness")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number, longest and digest of the periodic runs of every document, and a digest of the text without repeats."""
    runs = periodic_runs(docs)
    # The longest; of equal ones the first, then the one with the shortest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length DIV -best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
