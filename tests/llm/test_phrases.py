"""Phrases against a plain count of all runs of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from targetwise.llm import phrases

SCHEMA = "text string, lang string, phrase string, n long"


def count(rows):
    found = defaultdict(Counter)
    for text, lang, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            found[lang or "und"][""] += len(words)
            for m in range(1, 5):
                found[lang or "und"].update(" ".join(words[i : i + m]) for i in range(len(words) - m + 1))
    return found


def plain(rows, least, top, covered=80):
    out = set()
    for lang, f in count(rows).items():
        several = {p: n for p, n in f.items() if " " in p and n >= least}
        best = []
        for phrase, a in several.items():
            words = phrase.split(" ")
            if any(len(q) > len(phrase) and f" {phrase} " in f" {q} " and 100 * n >= covered * a for q, n in several.items()):
                continue
            score, k, left, right = min(
                (2_000_000 * a // (f[" ".join(words[:k])] + f[" ".join(words[k:])]), k, f[" ".join(words[:k])], f[" ".join(words[k:])])
                for k in range(1, len(words)))
            best.append((-score, -a, phrase.encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, f[""], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    # Invented words; "aa" is very common, and some control characters belong to words.
    pick = random.Random(3)
    words = ["aa"] * 8 + ["bb", "Cc", "dd", "é", "\x01", "a\x01", "aa\x1c", "中文", "New York City", "in spite of it", "x-y", "ee,", "ff.", "g\tg", "h\nh"]
    found = [(" ".join(pick.choices(words, k=pick.randint(0, 60))), pick.choice(["en", "en", "en\n", None]), "x", 1) for _ in range(150)]
    return found + [(None, "en", "x", 1), ("", None, "x", 1), (" ,. ", "zz", "x", 1), ("one", "zz", "x", 1)] + found[:20]


def test_collocations(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((30, 2000), (5, 12)):
        assert {tuple(r) for r in phrases.collocations(docs, least, top).collect()} == plain(rows, least, top)


def test_runs_are_merged_from_many_spills(monkeypatch, rows):
    """Tiny limits, so that containers burst, subtrees are spilled, ids start anew and runs are merged piece by piece."""
    import pyarrow as pa

    for name, value in (("_BLOCK", 50), ("_STREAM", 40), ("_WORDS", 12), ("_HELD", 60), ("_BURST", 4), ("_LINES", 3), ("_GATHERED", 5)):
        monkeypatch.setattr(phrases, name, value)
    texts = [(lang or "und", (text or "").encode()) for text, lang, *_ in rows]
    bounds = sorted({("en", b"aa aa "), ("en", b"aa aa aa bb "), ("en", b"bb "), ("und", b"c"), ("zz", b"one ")})
    for words in (12, 1000):
        monkeypatch.setattr(phrases, "_WORDS", words)
        pieces = defaultdict(list)
        for half in (texts[::2], texts[1::2]):
            batch = pa.RecordBatch.from_arrays([pa.array([x for x, _ in half]), pa.array([t for _, t in half], pa.binary())], ["lang", "text"])
            for out in phrases._count_runs(bounds)(iter([batch])):
                for row in out.to_pylist():
                    pieces[row["part"]].append(row)
        assert len(pieces) > 3
        found = Counter()
        for part in pieces.values():
            part.sort(key=lambda r: (r["lang"], r["first"]))
            batches = [pa.RecordBatch.from_pylist(part[i : i + 7]) for i in range(0, len(part), 7)]
            for out in phrases._merge_runs(20)(iter(batches)):
                for lang, phrase, n in zip(*(out.column(i).to_pylist() for i in range(3))):
                    found[lang, phrase] += n
        want = {(lang, p): n for lang, f in count(rows).items() for p, n in f.items() if n >= 20 or p == "" and n}
        assert {k: n for k, n in found.items() if n >= 20 or k[1] == ""} == want


def test_collocations_of_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
