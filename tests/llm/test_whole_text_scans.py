"""Rewriting, licence and repetition scans against plain recomputations; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from dinerank.llm import license_scan, middle_last, periodic_runs, queries

SCHEMA = "text string, doc_id long, row string, places string, piece string"


def table(spark, texts):
    """The texts as rows with ids from 0, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(text, i, "x", None, "y") for i, text in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    plain = ["".join(rng.choice("ab cé😀\n") for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", " \n", "a", "holds <S> itself", "ends in <", "<" * 30, "é😀" * 30_000, *plain, *plain[:5]]


def test_outputs_restore_the_texts(spark, texts):
    docs = table(spark, texts)
    outputs = {r.doc_id: r for r in middle_last.middle_last_texts(docs).collect()}
    digests = {r.doc_id: r for r in middle_last.middle_last_digests(docs).collect()}
    assert outputs.keys() == digests.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        text, found = text or "", digests[i]
        h1, h2, h3, h4 = (int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24))
        low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        parts = f"<P>{text[:low]}", f"<S>{text[high:]}", f"<M>{text[low:high]}"
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected = "plain", text, None, None
        elif h4 % 100 < 20:
            expected = "spm", parts[1] + parts[0] + parts[2], low, high - low
        else:
            expected = "psm", "".join(parts), low, high - low
        assert (found.form, outputs[i].output, found.prefix_chars, found.middle_chars) == expected
        assert (outputs[i].form, found.n) == (expected[0], len(text))
        assert found.output_sha256 == hashlib.sha256(expected[1].encode()).hexdigest()
        assert found.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {r.form for r in digests.values()} == {"plain", "psm", "spm"}


def test_repeated_rows_and_null_ids_are_rewritten_each(spark):
    rows = [("same text", 1), ("same text", 1), ("other", 1), ("same text", None), (None, None)]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    found = middle_last.middle_last_digests(docs).collect()
    assert sorted((r.doc_id or 0, r.restored_sha256) for r in found) == sorted(
        (i or 0, hashlib.sha256((text or "").encode()).hexdigest()) for text, i in rows)


def test_licence_names_equal_recount(spark):
    rng = random.Random(3)
    words = ["MIT", "License", "mit-license", "apache", "general public", "license", "é", "public", "x9"]
    texts = [None, "", "...", *("".join(rng.choice(words) + rng.choice([" ", "\n", ", "]) for _ in range(rng.randint(0, 60)))
                                for _ in range(80))]
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = {r.doc_id: r for r in license_scan.scan_licences(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for k in range(len(own)) for name, label in names.items() if tuple(own[k : k + len(name)]) == name]
        assert (found[i].n_words, sorted(map(tuple, found[i].places))) == (len(own), places)
        assert {label for _, label in places} <= set(found[i].labels)
        assert (found[i].score > 0) == bool(found[i].labels)


@pytest.mark.parametrize("text, openness, labels", [
    ("mit", 1.0, {"mit"}),
    ("mit or gpl-2.0-only and cc-by-nc-4.0", 1.0, {"mit", "gpl", "cc-by-nc"}),
    ("(mit or gpl-2.0-only) and cc-by-nc-4.0", 0.0, {"mit", "gpl", "cc-by-nc"}),
    ("gpl-2.0-or-later with classpath-exception-2.0 and apache-2.0", 0.5, {"gpl", "apache"}),
    ("mit */ and gpl-3.0", 1.0, {"mit"}),
    ("mit\nor gpl-3.0", 1.0, {"mit"}),
    ("((mit and lgpl-3.0", 0.5, {"mit", "lgpl"}),
    ("mit and (", 1.0, {"mit"}),
    ("mit) or gpl-3.0", 1.0, {"mit"}),
    ("mit and house-terms", 0.0, {"mit"}),
    ("(" * 50_000 + "mit" + ")" * 50_000, 1.0, {"mit"}),
])
def test_expressions(text, openness, labels):
    assert license_scan.parse_expression(text) == (openness, labels)


@pytest.mark.parametrize("text", ["", "house terms", "and mit", ")", "((", "or"])
def test_expressions_without_a_known_licence(text):
    assert license_scan.parse_expression(text) is None


def test_notices_and_tags(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "# SPDX-License-Identifier: (MIT OR Apache-2.0) */", "The license: see below",
             "GNU Lesser General Public License", 'the "license": "ISC", and more']
    found = {r.doc_id: (r.labels, r.openness) for r in license_scan.scan_licences(table(spark, texts)).collect()}
    assert found == {0: (["cc-by-nc"], 0.0), 1: (["apache", "mit"], 1.0), 2: ([], None), 3: (["gpl", "lgpl"], 0.0),
                     4: (["isc"], 1.0)}


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Every stretch of equal words at every distance; of those at the same place the smallest period."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                smaller = any(s <= start and start + length <= s + n and period % p == 0 for (s, n), p in runs.items())
                if length >= max(least, 2 * period) and not smaller:
                    runs[start, length] = period
                start = i + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def test_runs_equal_all_comparisons(spark):
    rng = random.Random(6)
    texts = [None, "", " \t", "one", "A a " * 6, "no no no no no no no no no no no", "so " * 12]
    for _ in range(150):
        words: list[str] = []
        while len(words) < 70:
            part = [rng.choice("xyÉ"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 15))]
            words += (part * 5)[: rng.randint(1, 45)]
        texts.append(" \n".join(words))
    docs = table(spark, texts)
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    report = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, 12)
        assert [tuple(r) for r in found[i].runs] == runs
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        assert found[i].collapsed == " ".join(kept)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        milli = 1000 * best[1] // best[2] if runs else None
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(report[i])[1:] == (len(runs), *best, milli, hashlib.sha256(listed.encode()).hexdigest(),
                                        hashlib.sha256(" ".join(kept).encode()).hexdigest())


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    assert middle_last.middle_last_texts(docs).count() == 0
    assert middle_last.middle_last_digests(docs).count() == 0
    assert license_scan.scan_licences(docs).count() == 0
    assert periodic_runs.periodic_runs(docs).count() == 0
