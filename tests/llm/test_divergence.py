"""Distances between sources against a plain count over all terms."""

import re
from collections import Counter, defaultdict

import pytest

from targetwise.llm import divergence

SCHEMA = "text string, lang string, source string, term string, value long"


def share(n, total, terms):
    return 1 + 1_000_000_000 * (n + 2) // (total + 2 * terms)


def far(p, q):
    return (p - q) ** 2 // (p + q)


def plain(rows, least_docs, top):
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        everywhere = {t: sum(counts[lang, s][t] for s in sources) for t in kept}
        shares = {s: {t: share(counts[lang, s][t], total[s], len(kept)) for t in kept} for s in sources}
        for s in sources:
            pairs = [(-sum(far(shares[s][t], shares[o][t]) for t in kept), o) for o in sources - {s}]
            wide = {t: share(everywhere[t], sum(everywhere.values()), len(kept)) for t in kept}
            over = [(-far(shares[s][t], wide[t]), t) for t in kept if counts[lang, s][t] and shares[s][t] > wide[t]]
            out |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(pairs, key=lambda x: (x[0], x[1].encode())), 1)}
            out |= {(lang, s, "term", t, -v, i) for i, (v, t) in enumerate(sorted(over, key=lambda x: (x[0], x[1].encode()))[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    # Invented words; source "a" holds most rows, "e" nothing but numbers, and language "xx" no kept term.
    found = [(None, None, None, "x", 1), ("", "en", None, "x", 1), ("12 34 ...", "en", "e", "x", 1), ("single", "xx", "a", "x", 1),
             ("other", "xx", "b", "x", 1), ("It's ÉTÉ été Éte été " * 40, "fr", "a", "x", 1), ("été x", "fr", "b", "x", 1),
             ("\x1cone\x85two　three 中文 a_b" * 30, "en", "𝔘", "x", 1)]
    for i in range(60):
        text = " ".join(f"{'xyz'[k % 3]}{chr(97 + (i * k) % 23)}" for k in range(1 + i % 17)) + " The THE the"
        found += [(text, ("en", "fr")[i % 2], "aaaaabcd"[i % 8], "x", 1)] * (1 + i % 3)
    return found


def test_source_divergence(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, top in ((3, 4), (10, 10)):
        found = divergence.source_divergence(docs, least, top).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain(rows, least, top)


def test_large_tables_are_joined_and_counts_handed_on_early(spark, rows, monkeypatch):
    monkeypatch.setattr(divergence, "_SMALL", 0)
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), 3, 4)
    assert {tuple(r) for r in found.collect()} == plain(rows, 3, 4)


def test_counting_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "_HELD", 5)
    monkeypatch.setattr(divergence, "_BLOCK", 7)
    texts = [b"One two three four", b"five six seven one", b""]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 3), pa.array(["a", "b", "a"]), pa.array(texts, pa.binary())],
                                       ["lang", "source", "text"])
    parts = [tuple(r.values()) for b in divergence._count(iter([batch, batch])) for r in b.to_pylist()]
    summed = Counter()
    for lang, source, term, n, n_docs in parts:
        assert n == n_docs
        summed[source, term] += n
    assert summed == Counter({(s, t): 2 for s, ts in (("a", "one two three four"), ("b", "five six seven one")) for t in ts.split()})


def test_source_divergence_of_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
