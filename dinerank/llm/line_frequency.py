"""Quality rules for documents, with line frequencies counted across each host.

Site furniture such as notices and licence lines repeats over the documents of a
host, while prose does not. Normalised lines are hashed and counted once per
distinct text, so copies of a document do not make its lines look like
furniture. Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerank.plans.writes import run_folder, write_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Sorted shingle values keep their place in the text in these low bits.
PLACE_BITS = (1 << 27) - 1


def text_mark(text: str | Column) -> Column:
    """A 64-bit hash that tells the texts of documents apart; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of words, symbols and repeats within every whole text.

    Returns (doc_id, mark, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words), one row per row of ``docs``. n_dup_lines counts lines with a
    word that equal an earlier line; n_repeat_words counts the words inside
    three-word windows that occur at least twice in the text. A null text has
    zero everywhere.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(
        F.col(id_column).alias("doc_id"), text_mark(text_column).alias("mark"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"), lines.alias("lines"),
    ).select(
        "doc_id", "mark", "words", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
        .alias("windows"),
    )
    # Sorting brings equal windows together; the full hash then confirms them.
    placed = F.transform(F.slice("windows", F.lit(1), F.greatest(F.size("windows") - 2, F.lit(0))),
                         lambda window, i: window.bitwiseAND(F.lit(~PLACE_BITS)).bitwiseOR(i.cast("long")))
    counted = counted.withColumn("placed", F.sort_array(placed))

    def place(value: Column) -> Column:
        return value.bitwiseAND(F.lit(PLACE_BITS)).cast("int")

    def same(value: Column, other: Column) -> Column:
        return (value.bitwiseXOR(other).bitwiseAND(F.lit(~PLACE_BITS)) == 0) & (
            F.get("windows", place(value)) == F.get("windows", place(other)))

    repeated = F.filter("placed", lambda value, i: F.coalesce(same(value, F.get("placed", i - 1)), F.lit(False))
                        | F.coalesce(same(value, F.get("placed", i + 1)), F.lit(False)))
    inside = F.flatten(F.transform(repeated, lambda value: F.array(place(value), place(value) + 1, place(value) + 2)))
    return counted.select("doc_id", "mark", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                          "n_dup_lines", F.size(F.array_distinct(inside)).cast("long").alias("n_repeat_words"))


def document_lines(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """(doc_id, mark, host, place, line, n_words): the lines with a word, as hashes of their normalised form."""
    lines = F.posexplode(F.split(F.coalesce(F.col(text_column), F.lit("")), "\n")).alias("place", "line")
    normal = F.lower(F.trim(F.regexp_replace("line", r"[\x20\x09-\x0D]+", " ")))
    return (
        docs.select(F.col(id_column).alias("doc_id"), text_mark(text_column).alias("mark"),
                    F.col(host_column).alias("host"), lines)
        .select("doc_id", "mark", "host", "place", F.xxhash64(normal).alias("line"),
                F.regexp_count("line", F.lit(WORD)).cast("long").alias("n_words"))
        .where("n_words > 0")
    )


def frequent_lines(lines: DataFrame, least: int) -> DataFrame:
    """(host, line): lines in more than ``least`` distinct texts of a host, however many texts it has."""
    found = lines.select("host", "line", "mark").distinct().groupBy("host", "line").agg(F.count("*").alias("n_found"))
    return found.where(F.col("n_found") > least).select("host", "line")


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, line_documents: int = 20,
                     max_removed: float = 0.5, id_column: str = "doc_id", text_column: str = "text",
                     host_column: str = "source") -> DataFrame:
    """Judges every document by its own text and by its host's frequent lines.

    Returns the columns of ``line_statistics`` with removed_places (the numbers,
    from 0, of lines that are frequent on the host), removed_words, base_failed
    and kept. A document fails with fewer than ``min_words`` words or when more
    than ``max_repeated`` of them lie in repeated three-word windows, and is
    depleted when more than ``max_removed`` of its words are in frequent lines.
    A null host is a host of its own. A null or blank text fails. Repeated rows
    get the same verdict each; an empty table gives no rows.
    """
    lines = document_lines(docs, id_column, text_column, host_column)
    frequent = frequent_lines(lines, line_documents)
    removed = (
        lines.alias("l").join(frequent.alias("f"), F.expr("l.host <=> f.host AND l.line = f.line"))
        .groupBy("l.doc_id", "l.mark").agg(F.collect_set(F.struct("l.place", "l.n_words")).alias("gone"))
        .select("doc_id", "mark", F.col("gone.place").alias("removed_places"),
                F.aggregate("gone", F.lit(0).cast("long"), lambda n, line: n + line.n_words).alias("removed_words"))
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    depleted = F.col("removed_words") > max_removed * F.col("n_words")
    return (
        line_statistics(docs, id_column, text_column).join(removed, ["doc_id", "mark"], "left")
        .withColumn("removed_places", F.coalesce("removed_places", F.array().cast("array<int>")))
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
        .withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)
    )


def apply_verdicts(docs: DataFrame, verdicts: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The kept documents with their frequent lines taken out; all columns of ``docs`` stay.

    The verdicts are written first: the optimizer would otherwise push the filter
    on them down and repeat the statistics inside it.
    """
    verdicts = write_table(verdicts, f"{run_folder(docs.sparkSession, 'quality')}/verdicts")
    kept = verdicts.where("kept").select("doc_id", "mark", "removed_places").dropDuplicates(["doc_id", "mark"])
    rest = F.array_join(F.filter(F.split(F.col(f"d.{text_column}"), "\n"),
                                 lambda line, i: ~F.array_contains("k.removed_places", i)), "\n")
    text = F.when(F.size("k.removed_places") > 0, rest).otherwise(F.col(f"d.{text_column}"))
    columns = [text.alias(c) if c == text_column else F.col(f"d.`{c}`") for c in docs.columns]
    same = (F.col(f"d.{id_column}") == F.col("k.doc_id")) & (text_mark(f"d.{text_column}") == F.col("k.mark"))
    return docs.alias("d").join(kept.alias("k"), same).select(*columns)
