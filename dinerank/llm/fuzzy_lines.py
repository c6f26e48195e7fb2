"""Removes lines that nearly repeat a line elsewhere in the corpus.

A line's shingles are the eight bytes from every character of its normalised form:
A-Z in lower case, white space as single spaces.
Their hashes fall into bins by their leading bits; the least value of every bin
forms the line's MinHash signature, and three distant bins make a band. All lines that
share a band are compared on their full shingle sets, and connected components
of similar lines keep one line each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerank.llm.shingles import byte_batches, mix
from dinerank.operators.components import connected_components
from dinerank.plans.writes import run_folder, write_table

BINS = 32
# Of two lines with a similarity of 0.8, each band is shared with a chance of 0.5, and all eight are missed by 0.3%.
BANDS = [f"band_{i}" for i in range(8)]
# Lines of a group that one task compares at a time, and shingles looked up at once.
BLOCK_LINES = 2_000
PART_SHINGLES = 1_000_000
# Codes that tell in advance most documents without a wanted line; a set of them takes some 20 MB at most.
ID_CODES = 1 << 20
EMPTY = np.iinfo(np.uint64).max
# A-Z become lower case and all white space but the line feed a space; other control characters count as one sign.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[:32] = 127
_NORMAL[[9, 11, 12, 13]] = 32
_NORMAL[10] = 10


class Lines:
    """The shingles of several texts, with the line of each; texts end in a line feed."""

    def __init__(self, texts: list[bytes]):
        data = _NORMAL[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
        self.first_line = np.cumsum([0] + [text.count(b"\n") + 1 for text in texts])
        # A run of spaces becomes one, and none at the start or end of a line.
        apart = data > 32
        inner = np.concatenate((apart[:1], apart[1:] | (apart[:-1] & (data[1:] == 32))))
        data = data[inner | (data == 10)]
        data = data[(data != 32) | (np.concatenate((data[1:], data[:1])) != 10)]
        ends = np.flatnonzero(data == 10)
        first = np.concatenate(([0], ends[:-1] + 1))
        # Eight bytes from each character on, as one number. The last ones reach over the line's end, where bytes
        # count as zero, so that every byte is in a shingle; a short line has one.
        padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
        windows = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,)).copy()
        starts = (data & 0xC0) != 0x80
        self.n_chars = np.add.reduceat(starts, first, dtype=np.int64) - 1
        for left in range(8):
            at = (ends - left)[ends - left >= first]
            if left < 5:
                starts[at] = False
            spare = np.uint64(8 * (8 - left) % 64)
            windows[at] = (windows[at] << spare) + spare
        starts[first[(ends > first) & (ends - first < 5)]] = True
        self.shingles = mix(windows[starts])
        self.bounds = np.searchsorted(np.flatnonzero(starts), np.append(first, len(data)))
        self.line = np.repeat(np.arange(len(ends)), np.diff(self.bounds))

    def marks(self) -> np.ndarray:
        """A hash of every line's shingles; lines that differ in case or spacing agree."""
        sums = np.zeros(len(self.shingles) + 1, dtype=np.uint64)
        np.cumsum(self.shingles, out=sums[1:])
        return mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]]).view(np.int64)

    def bands(self) -> np.ndarray:
        """One key for each line and band; blank lines share theirs."""
        least = np.full((len(self.bounds) - 1) * BINS, EMPTY, dtype=np.uint64)
        np.minimum.at(least, self.line * BINS + (self.shingles >> np.uint64(59)).astype(np.int64), self.shingles)
        bins = least.reshape(-1, BINS)
        # An empty bin borrows from the next filled one, so that a band speaks for three shingles in short lines too.
        for step in (1, 2, 4, 8, 16):
            bins = np.where(bins == EMPTY, np.roll(bins, -step, axis=1), bins)
        first, second, third = (bins[:, i : i + len(BANDS)] for i in (0, 8, 16))
        return mix(mix(mix(first) * np.uint64(3) + second) * np.uint64(3) + third).view(np.int64)


def line_signatures(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, place, mark, bands...) of the lines with at least ``min_chars`` characters in (doc_id, text)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for texts in byte_batches(batch["text"], 1 << 17):
                lines, own, ids = Lines(texts), ids[: len(texts)], ids[len(texts) :]
                counts = np.diff(lines.first_line)
                frame = pd.DataFrame(lines.bands(), columns=BANDS)
                frame.insert(0, "doc_id", np.repeat(own, counts))
                frame.insert(1, "place", np.arange(len(frame)) - np.repeat(lines.first_line[:-1], counts))
                frame.insert(2, "mark", lines.marks())
                yield frame[lines.n_chars >= min_chars]

    return docs.mapInPandas(sign, "doc_id long, place int, mark long, " + ", ".join(f"{b} long" for b in BANDS))


def linked_lines(groups: pd.DataFrame, similarity: float) -> np.ndarray:
    """Pairs of row numbers that join all similar lines of each group.

    ``groups`` has (hub, first, second, own, line), rows of a group together.
    Lines already joined are not compared again. Of two different blocks, only
    pairs across them are looked at. All groups are worked on at once: in each
    round one line of every group meets those after it.
    """
    lines = Lines(list(groups["line"]))
    # Row and 40 bits of the hash in one number, so that one sort gives the distinct shingles of every row.
    low = np.uint64(40)
    rows = np.repeat(np.arange(len(groups), dtype=np.uint64), np.diff(lines.bounds))
    sets = np.sort((rows << low) + (lines.shingles >> np.uint64(24)))
    sets = sets[np.concatenate(([True], sets[1:] != sets[:-1]))]
    bounds = np.searchsorted(sets, np.arange(len(groups) + 1, dtype=np.uint64) << low)
    sizes = np.diff(bounds)
    own = groups["own"].to_numpy()
    across = (groups["first"] != groups["second"]).to_numpy()
    keys = groups[["hub", "first", "second"]].to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
    ends = np.append(starts[1:], len(groups))
    group_starts, group_ends = starts, ends
    joined = np.arange(len(groups))
    pairs = []
    while len(starts := starts[(more := ends - starts > 1)]):
        ends = ends[more]
        n = ends - starts - 1
        pivots = np.repeat(starts, n)
        others = pivots + 1 + np.arange(len(pivots)) - np.repeat(np.cumsum(n) - n, n)
        near = np.minimum(sizes[pivots], sizes[others]) >= similarity * np.maximum(sizes[pivots], sizes[others]) - 1e-9
        near &= (joined[pivots] != joined[others]) & ~(across[pivots] & (own[pivots] == own[others]))
        pivots, others = pivots[near], others[near]
        parts = np.cumsum(sizes[others]) // PART_SHINGLES
        for part in np.unique(parts):
            mine, theirs = pivots[parts == part], others[parts == part]
            n = sizes[theirs]
            at = np.arange(n.sum()) + np.repeat(bounds[theirs] - (np.cumsum(n) - n), n)
            wanted = (sets[at] & np.uint64((1 << 40) - 1)) + (np.repeat(mine, n).astype(np.uint64) << low)
            found = sets[np.minimum(np.searchsorted(sets, wanted), len(sets) - 1)] == wanted
            common = np.add.reduceat(found, np.cumsum(n) - n, dtype=np.int64)
            alike = common >= similarity * (sizes[mine] + n - common) - 1e-9
            pairs.append(np.stack((mine[alike], theirs[alike]), axis=1))
            for i, j in pairs[-1]:
                if joined[i] != joined[j]:
                    last = np.searchsorted(group_ends, i, side="right")
                    whole = joined[group_starts[last] : group_ends[last]]
                    whole[whole == joined[j]] = joined[i]
        starts = starts + 1
    return np.concatenate(pairs) if pairs else np.empty((0, 2), dtype=np.int64)


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by ``key``, dealt anew so that no group is split."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pd.concat([held, batch], ignore_index=True) if held is not None else batch
        last = int((rows[key] == rows[key].iloc[-1]).all(axis=1).to_numpy().argmax())
        if last:
            yield rows.iloc[:last]
        held = rows.iloc[last:]
    if held is not None:
        yield held


def compare_members(members: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar lines of every group.

    ``members`` has (hub, mark), ``lines`` (mark, line). Large groups are
    compared in blocks.
    """
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    # Each pair of blocks meets once; a block meets itself where both numbers agree.
    blocked = members.join(sizes, "hub").withColumn("own", F.pmod(F.xxhash64("mark"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocked = blocked.select("mark", "hub", F.least("own", "other").alias("first"),
                             F.greatest("own", "other").alias("second"), "own")
    key = ["hub", "first", "second"]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, key):
            marks = groups["mark"].to_numpy()
            yield pd.DataFrame(marks[linked_lines(groups, similarity)], columns=["a", "b"])

    return (blocked.join(lines, "mark").repartition(*key).sortWithinPartitions(*key)
            .mapInPandas(confirm, "a long, b long"))


def id_code(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(ID_CODES))


def id_codes(ids: DataFrame) -> DataFrame:
    """(code): hashes of ``doc_id``, of which there are at most ``ID_CODES``, so that they can be broadcast."""
    return ids.select(id_code("doc_id").alias("code")).distinct()


def similar_lines(docs: DataFrame, similarity: float = 0.8, min_chars: int = 10, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(doc_id, place): the lines to remove, every one similar to a line that stays.

    Places count from 0. Of each component of similar lines the first stays, by
    document id and place. Lines with fewer than ``min_chars`` characters
    are too common by chance and stay, exact copies too. The limit holds for
    scripts without spaces between words as well.
    """
    folder = run_folder(docs.sparkSession, "fuzzy_lines")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    signed = write_table(line_signatures(texts, min_chars), f"{folder}/signatures")
    marks = write_table(signed.groupBy("mark").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")),
                        f"{folder}/marks")
    banded = signed.select("mark", F.explode(F.array(*BANDS)).alias("band"))
    # Bands with the same smallest mark are compared as one group.
    hubs = banded.groupBy("band").agg(F.min("mark").alias("hub"), F.max("mark").alias("last")).where("hub != last")
    members = write_table(banded.join(hubs, "band").select("hub", "mark").distinct(), f"{folder}/members")
    wanted = members.select("mark").distinct()
    firsts = marks.join(wanted, "mark", "left_semi").select("mark", "first.*")
    places = firsts.groupBy("doc_id").agg(
        F.collect_list(F.struct("mark", "place")).alias("places"))
    rows = F.split(F.col("text").cast("string"), "\n")
    # Most texts without such lines drop before the shuffle.
    wanted_texts = texts.withColumn("code", id_code("doc_id")).join(F.broadcast(id_codes(firsts)), "code", "left_semi")
    lines = wanted_texts.join(places, "doc_id").select(F.explode(F.transform(
        "places", lambda p: F.struct(p.mark.alias("mark"), F.get(rows, p.place).cast("binary").alias("line")))).alias("l"))
    links = compare_members(members, lines.select("l.*").where("line IS NOT NULL"), similarity)
    components = connected_components(links, "a", "b").withColumnRenamed("id", "mark")

    grouped = marks.select("mark", "first", "n").join(components, "mark", "left").withColumn(
        "component", F.coalesce("component", "mark"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.drop("n").join(kept, "component").select("mark", "kept")
    return signed.select("doc_id", "place", "mark").join(repeated, "mark").where(
        F.struct("doc_id", "place") != F.col("kept")).select("doc_id", "place")


def remove_similar_lines(docs: DataFrame, similarity: float = 0.8, min_chars: int = 10, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that nearly repeat an earlier one; columns and rows stay.

    A document can be left with an empty text, such as a full copy of another.
    Null texts stay null. Rows that repeat an id lose the same lines. An empty
    table gives no rows.
    """
    removed = write_table(similar_lines(docs, similarity, min_chars, id_column, text_column),
                          f"{run_folder(docs.sparkSession, 'fuzzy_lines')}/removed")
    places = removed.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    rest = F.array_join(F.filter(F.split(F.col(f"d.{text_column}"), "\n"),
                                 lambda line, i: ~F.array_contains("r.places", i)), "\n")
    text = F.when(F.col("r.places").isNull(), F.col(f"d.{text_column}")).otherwise(rest)
    columns = [text.alias(c) if c == text_column else F.col(f"d.`{c}`") for c in docs.columns]
    # Texts that surely keep all lines are not shuffled.
    codes = F.broadcast(id_codes(removed))
    code = id_code(id_column)
    changed = docs.join(codes, code == codes.code, "left_semi").alias("d").join(
        places.alias("r"), F.col(f"d.{id_column}") == F.col("r.doc_id"), "left").select(*columns)
    return changed.unionByName(docs.join(codes, code == codes.code, "left_anti"))
