"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period of at most half its length that
no neighbouring word continues. The stretches of 1, 2, 4, ... words are named so that equal ones share a name
(a dictionary of basic factors); a stretch that occurs once is not looked at again.
Where a stretch of m words recurs within 2m words, its successive occurrences form
arithmetic progressions. The step of a progression, and the way from it to the next
one, are proposed as periods, extended in both directions and kept once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.llm.shingles import byte_batches

FIRST_STEP = 64


def proposed_periods(words: np.ndarray, min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods): at least one place in each run with the run's period.

    A run of period q recurs with the stretches of m <= q < 2m words. Shorter periods
    are seen at the first m, for which runs of ``min_length`` are long enough.
    """
    first = 1 << max(1, (min_length + 1) // 2).bit_length() - 1
    at, names, m = np.arange(len(words)), words, 1
    while len(at):
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        same = names[1:] == names[:-1]
        if m >= first:
            # Way to the next occurrence; 0 behind the last one.
            step = np.append(np.where(same, at[1:] - at[:-1], 0), 0)
            ends = np.flatnonzero(np.append(step[1:] != step[:-1], True))
            beyond = np.minimum(np.repeat(ends, np.diff(ends, prepend=-1)) + 1, len(at) - 1)
            following = np.where((step > 0) & (step[beyond] > 0), at[beyond] + step[beyond] - at, 0)
            for period in (step, following):
                near = (period >= (m if m > first else 1)) & (period < 2 * m)
                yield at[near], period[near]
        again = np.append(same, False) | np.insert(same, 0, False)
        names = np.cumsum(np.insert(~same, 0, True))[again]
        at = at[again]
        named = np.zeros(len(words) + m, dtype=np.int64)
        named[at] = names
        behind = named[at + m]
        at, names = at[behind > 0], (names * (len(words) + 1) + behind)[behind > 0]
        m *= 2


def equal_stretch(words: np.ndarray, start: int, period: int, step: int) -> int:
    """Number of words from ``start`` on, in direction ``step``, that equal the one a period later."""
    size, n = FIRST_STEP, 0
    while True:
        low, high = (start + n, start + n + size) if step > 0 else (start - n - size + 1, start - n + 1)
        low, high = max(low, 0), min(high, len(words) - period)
        if low >= high:
            return n
        differ = (words[low:high] != words[low + period : high + period])[::step]
        if differ.any():
            return n + int(differ.argmax())
        n, size = n + high - low, 2 * size


def find_runs(words: np.ndarray, min_length: int = 12) -> np.ndarray:
    """(start, length, period) of every run in an array of word numbers, by start, then period."""
    found = list(proposed_periods(words, min_length))
    places, periods = (np.concatenate(part) for part in zip(*found)) if found else (words[:0], words[:0])
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    # Neighbouring places with the same period lie in the same run.
    new = np.ones(len(places), dtype=bool)
    new[1:] = (periods[1:] != periods[:-1]) | (places[1:] > places[:-1] + 1)
    runs = []
    last_period = last_end = 0
    for place, period in zip(places[new].tolist(), periods[new].tolist()):
        if period == last_period and place + period < last_end:
            continue
        start = place - equal_stretch(words, place - 1, period, -1)
        last_period, last_end = period, place + equal_stretch(words, place, period, 1) + period
        if last_end - start >= max(min_length, 2 * period):
            runs.append((start, last_end - start, period))
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), dtype=np.int64).reshape(-1, 3)


def text_runs(texts: list[bytes], min_length: int) -> Iterator[tuple[np.ndarray, str]]:
    """The runs of each text, and the text without their repeats."""
    words = [text.split() for text in texts]
    bounds = np.cumsum([0] + [len(w) for w in words])
    numbers, known = pd.factorize(np.array([w for text in words for w in text], dtype=object))
    # Equal words of different texts get different numbers, so no run leaves its text.
    numbers = numbers + np.repeat(np.arange(len(texts)), np.diff(bounds)) * len(known)
    runs = find_runs(numbers, min_length)
    firsts = np.searchsorted(runs[:, 0], bounds)
    for own, start, low, high in zip(words, bounds, firsts, firsts[1:]):
        found = runs[low:high] - (start, 0, 0)
        if len(found):
            # One up where repeats begin, one down where they end.
            depth = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(depth, found[:, 0] + found[:, 2], 1)
            np.add.at(depth, found[:, 0] + found[:, 1], -1)
            own = compress(own, np.cumsum(depth)[:-1] == 0)
        yield found, b" ".join(own).decode()


def periodic_runs(docs: DataFrame, min_length: int = 12, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed), one row per row of ``docs``.

    ``runs`` is an array of (start, length, period) in words from 0, by start, then
    period, with every run of at least ``min_length`` words. ``collapsed`` has the
    words of the text joined by single spaces, without those that lie in a run after
    its first period. Words are split at the space and the control characters 9 to 13
    and compared exactly. Null texts and texts without words have no runs and an
    empty ``collapsed``. Repeated rows and null ids are handled row by row. An empty
    table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for texts in byte_batches(batch.column("text").to_pylist()):
                found, collapsed = zip(*text_runs(texts, min_length))
                parts = [pa.array([runs[:, i] for runs in found], pa.list_(pa.int64())) for i in range(3)]
                yield pa.RecordBatch.from_arrays([ids[: len(texts)], *parts, pa.array(collapsed, pa.string())],
                                                 ["doc_id", "start", "length", "period", "collapsed"])
                ids = ids[len(texts) :]

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    found = source.mapInArrow(search, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, start array<long>, "
                                      "length array<long>, period array<long>, collapsed string")
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")
