"""Finds the licences that texts name, and whether their terms are open.

One Aho-Corasick automaton finds licence names and notices in the words of a text,
another finds identifier tags. The expression behind a tag, such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, goes through
a shunting-yard parser, which knows the operators ``and``, ``or`` and ``with``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from ahocorasick import Automaton

# Words are runs of letters and digits, with A-Z in lower case; characters beyond ASCII belong to words.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_TO_LOWER = bytes(range(256)).lower()


class Phrase(NamedTuple):
    """Words that name a licence, and how surely: 1 for a notice, less for a bare name."""

    words: str
    label: str
    weight: float


# Names that count at every place, also inside longer ones.
NAMES = (
    Phrase("mit license", "mit", 0.6),
    Phrase("apache license", "apache", 0.6),
    Phrase("general public license", "gpl", 0.6),
)
# Of these, the longest at a place counts.
NOTICES = (
    Phrase("released under the mit license", "mit", 1.0),
    Phrase("licensed under the mit license", "mit", 1.0),
    Phrase("permission is hereby granted free of charge to any person obtaining a copy", "mit", 1.0),
    Phrase("licensed under the apache license", "apache", 1.0),
    Phrase("licensed under the gnu general public license", "gpl", 1.0),
    Phrase("under the terms of the gnu general public license", "gpl", 1.0),
    Phrase("gnu gpl", "gpl", 0.6),
    Phrase("lesser general public license", "lgpl", 0.8),
    Phrase("affero general public license", "agpl", 0.8),
    Phrase("mozilla public license", "mpl", 0.8),
    Phrase("eclipse public license", "epl", 0.8),
    Phrase("bsd license", "bsd", 0.6),
    Phrase("redistribution and use in source and binary forms", "bsd", 1.0),
    Phrase("isc license", "isc", 0.6),
    Phrase("boost software license", "bsl", 0.8),
    Phrase("this is free and unencumbered software released into the public domain", "unlicense", 1.0),
    Phrase("cc0", "cc0", 0.6),
    Phrase("licensed under cc by", "cc-by", 1.0),
    Phrase("licensed under cc by sa", "cc-by-sa", 1.0),
    Phrase("licensed under cc by nc", "cc-by-nc", 1.0),
    Phrase("licensed under cc by nd", "cc-by-nd", 1.0),
    Phrase("licensed under cc by nc sa", "cc-by-nc", 1.0),
    Phrase("licensed under cc by nc nd", "cc-by-nc", 1.0),
    Phrase("creative commons attribution", "cc-by", 0.8),
    Phrase("creative commons attribution sharealike", "cc-by-sa", 0.8),
    Phrase("creative commons attribution share alike", "cc-by-sa", 0.8),
    Phrase("creative commons attribution noncommercial", "cc-by-nc", 0.8),
    Phrase("creative commons attribution non commercial", "cc-by-nc", 0.8),
    Phrase("creative commons attribution noderivatives", "cc-by-nd", 0.8),
)
TAGS = ("spdx-license-identifier:", "license-expression:", "license:", 'license":', "license':", "license =", "license=")
# How open the terms are: 1 for use under attribution at most, 0.5 where changes to the work itself stay under
# its licence, 0 where more is demanded or forbidden. The longest identifier that starts a name counts.
OPENNESS = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "bsl": 1.0, "unlicense": 1.0, "zlib": 1.0, "cc0": 1.0, "cc-by": 1.0,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5,
    "gpl": 0.0, "agpl": 0.0, "cc-by-sa": 0.0, "cc-by-nc": 0.0, "cc-by-nd": 0.0,
}
_TOKEN = re.compile(r"""[ \t"']*([()]|[a-z0-9][a-z0-9.+-]*)""")
_BINDING = {"or": 1, "and": 2, "with": 3}


def known_licence(name: str) -> str | None:
    """The label of an identifier such as ``gpl-2.0-only``, or None."""
    parts = name.rstrip("+").split("-")
    return next((label for n in range(len(parts), 0, -1) if (label := "-".join(parts[:n])) in OPENNESS), None)


def parse_expression(text: str, start: int = 0) -> tuple[float, set[str]] | None:
    """(openness, labels) of the licence expression in lower case that begins at ``start``.

    Either side of ``or`` may be chosen, both sides of ``and`` hold, and an exception
    behind ``with`` opens a licence half-way at least. The expression ends where no
    operand or operator follows, at the line's end at the latest. Brackets left open
    are closed there. Unknown licences count as closed. Without a known one there is
    no result.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels = set()

    def settle(binding: int) -> None:
        while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= binding:
            sign, right, left = waiting.pop(), values.pop(), values.pop()
            values.append(min(left, right) if sign == "and" else max(left, right))

    operand, depth = True, 0
    while token := _TOKEN.match(text, start):
        word = token[1]
        if operand and word == "(":
            waiting.append(word)
            depth += 1
        elif operand and word != ")" and word not in _BINDING:
            if waiting and waiting[-1] == "with":
                values.append(0.5)
            else:
                label = known_licence(word)
                labels.update({label} - {None})
                values.append(OPENNESS.get(label, 0.0))
            operand = False
        elif not operand and word == ")" and depth:
            settle(0)
            waiting.pop()
            depth -= 1
        elif not operand and word in _BINDING:
            settle(_BINDING[word])
            waiting.append(word)
            operand = True
        else:
            break
        start = token.end()
    while operand and waiting:
        # Nothing followed the last operator or bracket.
        operand = waiting.pop() == "("
    while waiting:
        settle(0)
        if waiting:
            waiting.pop()
    return (values[0], labels) if labels else None


class LicenceScanner:
    """Both automata, and what their matches mean."""

    def __init__(self, names: tuple[Phrase, ...], notices: tuple[Phrase, ...]):
        # Names and notices can be equal, so each phrase has a list of meanings.
        meanings: dict[str, list[tuple[Phrase, bool]]] = {}
        for phrase in (*names, *notices):
            meanings.setdefault(f" {phrase.words} ", []).append((phrase, phrase in names))
        self.phrases = _automaton(meanings)
        self.tags = _automaton({tag: len(tag) for tag in TAGS})

    def scan(self, text: bytes) -> tuple:
        """(n_words, places, labels, score, openness) of a whole text; places are (word, label) of names."""
        words = text.translate(_WORDS).split()
        joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
        places, notices = [], {}
        word = last = 0
        for end, meanings in self.phrases.iter(joined):
            # Spaces up to the end of a match are the words before and in it.
            word += joined.count(" ", last, end)
            last = end
            for phrase, is_name in meanings:
                start = word - phrase.words.count(" ") - 1
                if is_name:
                    places.append((start, phrase))
                elif start not in notices or len(phrase.words) > len(notices[start].words):
                    notices[start] = phrase
        found = [phrase for _, phrase in places] + list(notices.values())
        labels = {phrase.label for phrase in found}
        score = max((phrase.weight for phrase in found), default=0.0)
        terms = [OPENNESS.get(label, 0.0) for label in labels]
        lower = text.translate(_TO_LOWER).decode("latin-1")
        for end, _ in self.tags.iter(lower):
            if expression := parse_expression(lower, end + 1):
                terms.append(expression[0])
                labels |= expression[1]
                score = 1.0
        return len(words), [(start, phrase.label) for start, phrase in places], sorted(labels), score, min(terms, default=None)


def _automaton(words: dict[str, object]) -> Automaton:
    from ahocorasick import Automaton

    automaton = Automaton()
    for word, value in words.items():
        automaton.add_word(word, value)
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=4)
def worker_scanner(names: tuple[Phrase, ...], notices: tuple[Phrase, ...]) -> LicenceScanner:
    """One scanner for all tasks of a Python worker."""
    return LicenceScanner(names, notices)


def scan_licences(docs: DataFrame, names: tuple[Phrase, ...] = NAMES, notices: tuple[Phrase, ...] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, places, labels, score, openness), one row per row of ``docs``.

    ``places`` is an array of (word, label): every place of one of ``names``, by its
    end, with words counted from 0. ``labels`` has the licences of names, notices and
    tagged expressions, sorted. ``score`` is how surely the text names a licence, from
    0 without any to 1 for a notice or an identifier. ``openness`` is that of the
    strictest terms found, see ``OPENNESS``; null without any. Null and empty texts
    have no words. Repeated rows and null ids are handled row by row. An empty table
    gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = worker_scanner(names, notices)
        for batch in batches:
            rows = [scanner.scan(text or b"") for text in batch.column("text").to_pylist()]
            n_words, places, labels, score, openness = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_words, pa.int64()),
                pa.array([[word for word, _ in found] for found in places], pa.list_(pa.int64())),
                pa.array([[label for _, label in found] for found in places], pa.list_(pa.string())),
                pa.array(labels, pa.list_(pa.string())), pa.array(score, pa.float64()), pa.array(openness, pa.float64()),
            ], ["doc_id", "n_words", "word", "label", "labels", "score", "openness"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    found = source.mapInArrow(scan, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                    "word array<long>, label array<string>, labels array<string>, score double, openness double")
    return found.select("doc_id", "n_words", F.arrays_zip("word", "label").alias("places"), "labels", "score", "openness")
