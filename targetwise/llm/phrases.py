"""Phrases whose words occur together far more often than apart, counted in tries of word ids."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetwise.llm.batches import short_batches
from targetwise.session import checkpoint

LEAST = 30
TOP = 2000
# A phrase says nothing of its own if a longer one with it occurs at least this often in a hundred.
COVERED = 80

# A-Z become lower case, a tab a blank, and what ends a phrase a line end.
_CLEAN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_GAP = re.compile(rb"[ \n]")
# Bytes of a text that are split at once, and words that are put into the trie at once.
_BLOCK, _STREAM = 1 << 20, 1 << 18
# A task holds at most about so many different words and entries; a container with more entries than the last bursts.
_WORDS, _HELD, _BURST = 1 << 19, 1 << 20, 1 << 14
# Bits of an id; last bits of a first and of a second word's id that are told apart only within a container.
_BITS, _LOW, _UPPER = 20, 3, 10
_MASK = (1 << _BITS) - 1
# Entries of a run that travel together, and entries that a merging task gathers before it goes on.
_LINES, _GATHERED = 1000, 1 << 17
# Documents whose phrases decide where the ranges are cut.
_SAMPLE = 2000


class _Ids(dict):
    """Ids of a language's words; no other language shares them."""

    def __init__(self, lang: str, words: list[bytes], langs: list[str]):
        self.lang, self.words, self.langs = lang, words, langs

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self.words)
        self.words.append(word + b" ")
        self.langs.append(self.lang)
        return place


class _Trie:
    """How often each run of four words occurs; empty words follow where a piece of text ends.

    The id of the first word, without its last bits, leads to a container: a
    hash table of all that begins so. One that has grown too large bursts into
    containers by first word and the upper bits of the second.
    """

    def __init__(self):
        self.words, self.langs = [b" "], [""]
        self.ids: dict[str, _Ids] = {}
        self.boxes: dict[int, Counter] = defaultdict(Counter)
        self.burst: list[int] = []
        # Words still to be counted, with three zeros after each piece.
        self.stream: list[int] = []
        self.grown = 0

    def add(self, lang: str, text: bytes) -> Iterator[dict[str, list[tuple[bytes, ...]]]]:
        """Count a whole text; return what had to be spilled meanwhile."""
        text, start = text.translate(_CLEAN), 0
        while start < len(text):
            gap = _GAP.search(text, start + _BLOCK)
            end = gap.start() if gap else len(text)
            ids = self.ids.setdefault(lang, _Ids(lang, self.words, self.langs))
            *ended, last = text[start:end].split(b"\n")
            for piece in ended:
                self.stream += map(ids.__getitem__, piece.split())
                self.stream += (0, 0, 0)
            self.stream += map(ids.__getitem__, last.split())
            start = end
            if len(self.stream) > _STREAM:
                yield from self._count()
        self.stream += (0, 0, 0)

    def _count(self) -> Iterator[dict[str, list[tuple[bytes, ...]]]]:
        words = np.array(self.stream, np.int64)
        first, second = words[:-3], words[1:-2]
        keys = (first & (1 << _LOW) - 1) << 3 * _BITS | second << 2 * _BITS | words[2:-1] << _BITS | words[3:]
        box, there = first >> _LOW, first > 0
        box = np.where(np.isin(box, self.burst), self._below(box, keys), box)
        box, keys = box[there], keys[there]
        order = np.argsort(box, kind="stable")
        box, keys = box[order], keys[order].tolist()
        starts = np.flatnonzero(np.diff(box, prepend=-1))
        for b, start, end in zip(box[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            self.boxes[b].update(keys[start:end])
        self.grown += len(words)
        self.stream = self.stream[-3:]
        if len(self.words) > _WORDS:
            yield self.spill()
            left = [(self.langs[i], self.words[i][:-1]) for i in self.stream]
            self.__init__()
            self.stream = [word and self.ids.setdefault(lang, _Ids(lang, self.words, self.langs))[word] or 0 for lang, word in left]
        elif self.grown > _HELD and (held := sum(map(len, self.boxes.values()))) > _HELD:
            yield self.spill(_HELD // 4)
            self.grown = _HELD // 4
        elif self.grown > _HELD:
            self.grown = held

    @staticmethod
    def _below(box: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
        """Containers that take the place of ``box``."""
        return box + 1 << 2 * _BITS | keys >> 2 * _BITS + _UPPER

    def spill(self, keep: int = 0) -> dict[str, list[tuple[bytes, ...]]]:
        """Take out whole subtrees, the largest first, until ``keep`` entries stay: a sorted run for each language."""
        for b in [b for b, counts in self.boxes.items() if b <= _MASK and len(counts) > _BURST]:
            self.burst.append(b)
            parts = defaultdict(dict)
            counts = self.boxes.pop(b)
            for below, (key, n) in zip(self._below(b, np.fromiter(counts, np.int64)).tolist(), counts.items()):
                parts[below][key] = n
            self.boxes.update((below, Counter(part)) for below, part in parts.items())
        held, out = sum(map(len, self.boxes.values())), []
        for b in sorted(self.boxes, key=lambda b: -len(self.boxes[b])):
            if held <= keep:
                break
            out.append((b, self.boxes.pop(b)))
            held -= len(out[-1][1])
        keys = np.fromiter(chain.from_iterable(counts for _, counts in out), np.int64)
        times = np.fromiter(chain.from_iterable(counts.values() for _, counts in out), np.int64)
        box = np.repeat(np.array([b if b <= _MASK else (b >> 2 * _BITS) - 1 for b, _ in out], np.int64), [len(c) for _, c in out])
        ids = [box << _LOW | keys >> 3 * _BITS, *(keys >> i * _BITS & _MASK for i in (2, 1, 0))]
        # Each word ends with a blank, so runs of words sort as their words do.
        rank = np.empty(len(self.words), np.int64)
        rank[sorted(range(len(rank)), key=self.words.__getitem__)] = np.arange(len(rank))
        order = np.lexsort((rank[ids[3]], rank[ids[0]] << 2 * _BITS | rank[ids[1]] << _BITS | rank[ids[2]]))
        ids, times = [i[order] for i in ids], times[order]
        ends = {n: b"%d\n" % n for n in set(times.tolist())}
        langs, runs = np.array(self.langs, object)[ids[0]], {}
        for lang in set(langs.tolist()):
            here = langs == lang
            words = [map(self.words.__getitem__, i[here].tolist()) for i in ids]
            runs[lang] = list(zip(*words, map(ends.__getitem__, times[here].tolist())))
        return runs

    def end(self) -> Iterator[dict[str, list[tuple[bytes, ...]]]]:
        if len(self.stream) > 3:
            yield from self._count()
        yield self.spill()


def _count_runs(bounds: list[tuple[str, bytes]]) -> Callable:
    """Count texts and cut the sorted runs at ``bounds``, so that each range of phrases can be merged by itself."""

    def rows(runs: dict[str, list[tuple[bytes, ...]]]) -> pa.RecordBatch:
        found = []
        for lang, run in runs.items():
            part = bisect_left(bounds, (lang, b""))
            cuts = [bisect_left(run, phrase, key=b"".join) for of, phrase in bounds[part:] if of == lang]
            for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(run)])):
                found += [(lang, part + i, b"".join(run[k]), b"".join(chain.from_iterable(run[k : min(k + _LINES, b)]))) for k in range(a, b, _LINES)]
        columns = zip(*found) if found else ((),) * 4
        kinds = (pa.string(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "part", "first", "run"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _Trie()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                yield from map(rows, trie.add(lang, text.as_py()))
        yield from map(rows, trie.end())

    return of


def _merge_runs(least: int) -> Callable:
    """Merge the sorted runs of a range and sum them up along the trie.

    Pieces of runs come in the order of their first phrase, so what sorts
    before the next piece is complete. Only the nodes on the way to the current
    phrase are held. Those with ``least`` occurrences are returned, and the
    ones at either end of the range, which go on in the next, with any number.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, bytes, int]] = []
        waiting: list[bytes] = []
        # The current phrase, what is counted at each of its words, and how many of these nodes began before the range.
        phrase, counts, before = [b""] * 4, [0] * 4, 4
        lang, total, limit = None, 0, _GATHERED

        def leave(depth: int, upto: int) -> None:
            """Close the nodes below ``depth``; return those with enough occurrences, and any up to depth ``upto``."""
            for i in (3, 2, 1, 0)[: 4 - depth]:
                n, counts[i] = counts[i], 0
                if phrase[i] and (n >= least or i < upto):
                    found.append((lang, b" ".join(phrase[: i + 1]), n))
                if i:
                    counts[i - 1] += n

        def take(run: list[bytes]) -> None:
            nonlocal phrase, before, total
            a, b, c, d = phrase
            for line in run:
                e, f, g, h, n = line.split(b" ")
                n = int(n)
                total += n
                if e != a or f != b or g != c or h != d:
                    depth = 0 if e != a else 1 if f != b else 2 if g != c else 3
                    if depth == 3 and before < 4 and counts[3] < least:
                        counts[2] += counts[3]
                        counts[3] = 0
                    elif total > n:
                        leave(depth, before)
                        before = min(before, depth)
                    phrase = [e, f, g, h]
                    a, b, c, d = phrase
                counts[3] += n

        def rows() -> pa.RecordBatch:
            langs, phrases, counts = zip(*found) if found else ((),) * 3
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                ["lang", "phrase", "n"])

        def finish() -> None:
            waiting.sort()
            take(waiting)
            waiting.clear()
            if total:
                leave(0, 4)
                found.append((lang, b"", total))

        for batch in batches:
            for here, first, run in zip(*(batch.column(c).to_pylist() for c in ("lang", "first", "run"))):
                if here != lang:
                    finish()
                    phrase, before, lang, total, limit = [b""] * 4, 4, here, 0, _GATHERED
                elif len(waiting) > limit:
                    waiting.sort()
                    ready = bisect_left(waiting, first)
                    take(waiting[:ready])
                    del waiting[:ready]
                    limit = max(_GATHERED, 2 * len(waiting))
                waiting += run.splitlines()
            yield rows()
        finish()
        yield rows()

    return of


def _bounds(texts: DataFrame, parts: int) -> list[tuple[str, bytes]]:
    """Phrases that cut all phrases into about ``parts`` equal ranges.

    They come from a sample of about ``_SAMPLE`` documents. It decides which
    task merges a phrase, never how often the phrase counts.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words = text.as_py().translate(_CLEAN).split()
                step = 16 + len(words) // 1000
                found += [(lang, b" ".join(words[i : i + 4]) + b" ") for i in range(0, len(words), step)]
            langs, phrases = zip(*found) if found else ((),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.binary())], ["lang", "phrase"])

    sample = texts.sample(min(1.0, _SAMPLE / max(1, texts.count())), 7)
    phrases = sorted({tuple(r) for r in sample.mapInArrow(of, "lang string, phrase binary").collect()})
    cuts = {phrases[len(phrases) * i // parts] for i in range(1, parts)} if phrases else ()
    return sorted((lang, bytes(phrase)) for lang, phrase in cuts)


def count_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, phrase, n`` of the phrases of one to four words in ``docs(text, lang)`` that occur ``least`` times.

    The empty phrase counts all words of the language. Every place of a text
    is counted once, with the words that follow it, in a trie; shorter phrases
    are its inner nodes. A task that holds too much spills whole subtrees as
    sorted runs. These are cut into the same ranges of phrases everywhere and
    merged range by range, so that a very common word is shared by many tasks.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with short_batches(docs.sparkSession):
        runs = texts.mapInArrow(_count_runs(_bounds(texts, parts)), "lang string, part int, first binary, run binary")
        merged = runs.repartitionById(parts, "part").sortWithinPartitions("lang", "first").mapInArrow(
            _merge_runs(least), "lang string, phrase string, n long")
        return checkpoint(merged.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
            (F.col("n") >= least) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(text, lang)``: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to four words and occurs ``a`` times, at least ``least``.
    Cut in two, its parts occur ``l`` and ``r`` times, and the cut scores
    2,000,000 a / (l + r), rounded down. The lowest score counts, of equal ones
    that of the earliest cut. Phrases within a longer one that occurs at least
    ``covered`` times in a hundred of theirs are left out. ``n`` is the
    language's number of words. Ties go to the more frequent phrase, then to
    the first by name.

    Letters A-Z count as lower case; ``.,;:!?`` and line ends end a phrase.
    Null text counts as empty, a null language as ``und``; repeated rows count
    each. Other columns are ignored.
    """
    counts = count_phrases(docs, least)
    phrases = counts.withColumn("words", F.split("phrase", " "))
    several = phrases.where(F.size("words") > 1)

    def words(start: str, n: str) -> str:
        return f"array_join(slice(words, {start}, {n}), ' ')"

    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    sides = cuts.selectExpr("lang", "phrase", "a", "k", f"{words('1', 'k')} left_part", f"{words('k + 1', 'size(words) - k')} right_part")
    for side, name in (("left_part", "l"), ("right_part", "r")):
        sides = sides.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = sides.withColumn("score", F.expr("(cast(2000000 as decimal(10,0)) * cast(a as decimal(20,0))) div cast(l + r as decimal(20,0))"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    inner = f"flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> {words('i', 'm')})))"
    longer = several.where(F.size("words") > 2).select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("n").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = best.join(longer, ["lang", "phrase"], "left").where(F.expr(
        f"longer is null or 100BD * longer < {covered}BD * a")).select("lang", "phrase", "a", "best.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return first.join(counts.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
