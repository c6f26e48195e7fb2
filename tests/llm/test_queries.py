"""The corpus queries over whole stored tables against plain recounts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from dinerank.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The general forms of secrets: kind, pattern, group that must be long enough, its least length.
SECRETS = (
    ("assign", r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12, re.I | re.A),
    ("access", r"AKIA[A-Z0-9]+", 0, 18, 0),
    ("hex", r"[0-9a-f]+", 0, 16, 0),
)


@pytest.fixture(scope="module")
def documents(odd):
    table = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(table["doc_id"].to_pylist(), (text or "" for text in table["text"].to_pylist())))


def test_secrets(spark, odd, documents):
    found = {r.doc_id: r for r in queries.document_secrets(spark, odd).collect()}
    assert found.keys() == documents.keys()
    for doc_id, text in documents.items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, pattern, group, least, flags) in enumerate(SECRETS)
                 for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
        counts = Counter(kind for _, _, kind, _ in spans)
        row = found[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[kind] for kind, *_ in SECRETS)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(row.spans.split(","))


def test_quality(spark, odd, documents):
    found = {r.doc_id: r for r in queries.document_quality(spark, odd).collect()}
    assert found.keys() == documents.keys()
    for doc_id, text in documents.items():
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        row = found[doc_id]
        assert (row.n_words, row.n_symbols, row.n_repeat_words) == (len(words), len(re.findall(r"[#*$%&|<>]", text)), len(inside))
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_page_rules(spark, odd):
    table = pq.read_table(f"{odd}/pages.parquet", columns=["page_id", "url"])
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
    expected = []
    for page_id, url in zip(table["page_id"].to_pylist(), table["url"].to_pylist()):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups() if "://" in (url or "") else ("", "")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [(len(h + p), h + p, verdict) for verdict, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected.append((page_id, host, path, *(max(fitting)[1:] if fitting else (None, None))))
    rows = queries.page_verdicts(spark, odd).collect()
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {r.verdict for r in rows} <= {"allow", "block"}
