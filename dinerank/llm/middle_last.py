"""Moves the middle of texts to their end, so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix, each behind a marker, with the middle
last. The output travels in pieces of bounded size, keyed by document and place.
They are partitioned by document and sorted by place within each partition (a
secondary sort), so a task streams them into a digest and holds one piece at a time.
The markers and the form tell the former order: a second sort in the same
partitions restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FORMER_ORDER = (PREFIX, MIDDLE, SUFFIX)
# Characters of text in a piece; Spark puts up to 10,000 pieces in a batch.
PIECE_CHARS = 4096
# A batch is passed on when it has this many rows or characters.
BATCH_ROWS, BATCH_CHARS = 5_000, 1 << 22

PIECES = pa.schema([("mark", pa.int64()), ("row", pa.int64()), ("place", pa.int32()), ("doc_id", pa.string()),
                    ("form", pa.string()), ("piece", pa.string())])
FORMER_PIECES = pa.schema([("mark", pa.int64()), ("row", pa.int64()), ("part", pa.int32()), ("place", pa.int32()),
                           ("doc_id", pa.string()), ("form", pa.string()), ("output_sha256", pa.string()),
                           ("piece", pa.string())])
OUTPUTS = pa.schema([("doc_id", pa.string()), ("form", pa.string()), ("output", pa.string())])
DIGESTS = pa.schema([("doc_id", pa.string()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def spark_schema(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size; the last column is the long one."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def cut_text(text: str, key: str, changed_percent: int, spm_percent: int) -> tuple[str, list[str]]:
    """The form of a text, and its parts in output order with their markers.

    ``key`` decides by its hash about the form and the two cuts, so reruns agree.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, changed, form = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or changed % 100 >= changed_percent or any(marker in text for marker in FORMER_ORDER):
        return "plain", [text]
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    parts = dict(zip(FORMER_ORDER, (text[:low], text[low:high], text[high:])))
    order = "spm" if form % 100 < spm_percent else "psm"
    return order, [marker + parts[marker] for marker in ORDERS[order]]


def output_pieces(docs: DataFrame, changed_percent: int, spm_percent: int, seed: int, id_column: str,
                  text_column: str) -> DataFrame:
    """Pieces of every output; those of a row lie in one partition, in order of place. A part starts a new piece."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for mark, row, doc_id, text in rows:
            form, parts = cut_text(text or "", f"{seed}:{doc_id}", changed_percent, spm_percent)
            starts = ((part, i) for part in parts for i in range(0, len(part) or 1, PIECE_CHARS))
            for place, (part, i) in enumerate(starts):
                yield mark, row, place, doc_id, form, part[i : i + PIECE_CHARS]

    doc_id, text = F.col(id_column).cast("string"), F.col(text_column)
    # The mark follows from the contents alone, so a repeated task deals the same rows to the same partitions.
    # The row tells repeated rows apart.
    source = docs.select(F.xxhash64(doc_id, text).alias("mark"), F.monotonically_increasing_id().alias("row"),
                         doc_id.alias("doc_id"), text.alias("text"))
    pieces = source.mapInArrow(lambda batches: batches_of(cut(rows_of(batches)), PIECES), spark_schema(PIECES))
    return pieces.repartition("mark").sortWithinPartitions("mark", "row", "place")


def middle_last_texts(docs: DataFrame, changed_percent: int = 90, spm_percent: int = 20, seed: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, form, output), one row per row of ``docs``.

    About ``changed_percent`` of the texts are rewritten, of these ``spm_percent``
    with the suffix first (form ``spm``), the others with the prefix first
    (``psm``). Empty and null texts and those that hold a marker stay as they are
    (``plain``); a null text becomes empty. Cuts fall between code points. Rows that
    repeat an id get the same draw. An empty table gives no rows.
    """

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, pieces in groupby(rows, itemgetter(0, 1)):
            _, _, _, doc_id, form, first = next(pieces)
            yield doc_id, form, first + "".join(piece for *_, piece in pieces)

    pieces = output_pieces(docs, changed_percent, spm_percent, seed, id_column, text_column)
    outputs = pieces.mapInArrow(lambda batches: batches_of(join(rows_of(batches)), OUTPUTS), spark_schema(OUTPUTS))
    return outputs.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))


def middle_last_digests(docs: DataFrame, changed_percent: int = 90, spm_percent: int = 20, seed: int = 1,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256), one row per row of ``docs``.

    Checks the texts of ``middle_last_texts`` without joining them: the second
    digest is of the text restored from the output and its form, and equals that
    of the original. ``n`` counts its code points; the sizes of the parts are null
    in plain texts. Odd rows are treated as there.
    """

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Pieces without markers and with their former part; a last one has the digest of the output."""
        for (mark, row), pieces in groupby(rows, itemgetter(0, 1)):
            output, part = hashlib.sha256(), 0
            for _, _, place, doc_id, form, piece in pieces:
                output.update(piece.encode())
                marker = next((m for m in FORMER_ORDER if form != "plain" and piece.startswith(m)), "")
                part = FORMER_ORDER.index(marker) if marker else part
                yield mark, row, part, place, doc_id, form, None, piece[len(marker) :]
            yield mark, row, len(FORMER_ORDER), 0, doc_id, form, output.hexdigest(), ""

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, pieces in groupby(rows, itemgetter(0, 1)):
            restored, sizes = hashlib.sha256(), [0] * (len(FORMER_ORDER) + 1)
            for _, _, part, _, doc_id, form, output, piece in pieces:
                restored.update(piece.encode())
                sizes[part] += len(piece)
            prefix, middle = sizes[:2] if form != "plain" else (None, None)
            yield doc_id, sum(sizes), form, prefix, middle, output, restored.hexdigest()

    pieces = output_pieces(docs, changed_percent, spm_percent, seed, id_column, text_column)
    former = pieces.mapInArrow(lambda batches: batches_of(digest(rows_of(batches)), FORMER_PIECES),
                               spark_schema(FORMER_PIECES))
    digests = former.sortWithinPartitions("mark", "row", "part", "place").mapInArrow(
        lambda batches: batches_of(restore(rows_of(batches)), DIGESTS), spark_schema(DIGESTS))
    return digests.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))
