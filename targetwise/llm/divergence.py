"""How far the sources of a language differ in their words, by a frequent-pattern tree of term counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetwise.llm.batches import short_batches
from targetwise.session import checkpoint

LEAST_DOCS = 10
TOP_TERMS = 10
# Terms are runs of letters A-Z and of everything beyond ASCII; all else becomes a blank.
_AS_TERMS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# Counts that a task holds before it hands them on, and bytes of a text that are split at once.
_HELD, _BLOCK = 1 << 18, 1 << 20
# Nodes of a tree that are held at once.
_NODES = 1 << 17
# Rows up to which a table of sources is broadcast.
_SMALL = 100_000


def _terms(text: bytes) -> Iterator[list[bytes]]:
    text, start = text.translate(_AS_TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + _BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, summed over a part of the texts."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            columns = [pa.array(terms, pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                       pa.array(map(docs[lang, source].__getitem__, terms), pa.int64())]
            group = [pa.repeat(pa.scalar(x, pa.string()), len(terms)) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays([*group, *columns], ["lang", "source", "term", "n", "n_docs"])
        counts.clear(), docs.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            group, seen = (lang.as_py(), source.as_py()), set()
            for terms in _terms(text.as_py()):
                counts[group].update(terms)
                seen.update(terms)
            docs[group].update(seen)
            held += len(seen)
            if held > _HELD and (held := sum(map(len, counts.values()))) > _HELD:
                yield from rows()
                held = 0
    yield from rows()


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, plus one: ``1 + 10^9 (n + 2) / (total + 2 terms)``, rounded down.

    Divided in two steps, so that totals up to 9 * 10^13 stay exact. NULL in a language without terms.
    """
    whole = f"nullif({total} + 2 * {terms}, 0)"
    return F.expr(f"1 + 10000 * ({n} + 2) div {whole} * 100000 + 10000 * ({n} + 2) % {whole} * 100000 div {whole}")


def _far(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


class _Tree:
    """Paths of ``(source, share, lowest share)`` in sorted order, with equal beginnings held once."""

    def __init__(self):
        self.nodes: list[tuple[int, int, int]] = []
        self.above: list[int] = []
        self.times: list[int] = []
        self.path: list[int] = []

    def insert(self, path: list[tuple[int, int, int]], times: int) -> None:
        common = 0
        for at, node in zip(self.path, path):
            if self.nodes[at] != node:
                break
            common += 1
        del self.path[common:]
        for node in path[common:]:
            self.above.append(self.path[-1] if self.path else -1)
            self.path.append(len(self.nodes))
            self.nodes.append(node)
            self.times.append(0)
        self.times[self.path[-1]] += times

    def corrections(self, sources: int) -> np.ndarray:
        """For each two sources, what terms of both change in their distance.

        A node stands for all terms below it, so each pair of a node and one of its ancestors is looked at once.
        """
        for at in range(len(self.nodes) - 1, 0, -1):
            if self.above[at] >= 0:
                self.times[self.above[at]] += self.times[at]
        sums = np.zeros((sources, sources), np.int64)
        source, share, low = np.array(self.nodes, np.int64).reshape(-1, 3).T
        above, times = np.array(self.above, np.int64), np.array(self.times, np.int64)
        node = np.flatnonzero(above >= 0)
        other = above[node]

        def far(p: np.ndarray, q: np.ndarray) -> np.ndarray:
            return (p - q) ** 2 // (p + q)

        while len(node):
            p, q, p0, q0 = share[node], share[other], low[node], low[other]
            change = far(p, q) - far(p, q0) - far(p0, q) + far(p0, q0)
            np.add.at(sums, (source[other], source[node]), times[node] * change)
            other = above[other]
            node, other = node[other >= 0], other[other >= 0]
        return sums


def _correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of sorted paths, from one tree after another of about ``_NODES`` nodes."""
    tree, names, last = _Tree(), {}, None

    def rows() -> pa.RecordBatch:
        sums, found = tree.corrections(len(names)), list(names)
        a, b = np.nonzero(sums)
        tree.__init__()
        names.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([last] * len(a), pa.string()), *(pa.array([found[i] for i in x], pa.string()) for x in (a, b)),
             pa.array(sums[a, b])], ["lang", "source", "item", "value"])

    for batch in batches:
        for lang, sources, shares, lows, times in zip(*(batch.column(c).to_pylist() for c in range(5))):
            if lang != last or len(tree.nodes) > _NODES:
                yield rows()
            last = lang
            tree.insert([(names.setdefault(s, len(names)), p, low) for s, p, low in zip(sources, shares, lows)], times)
    yield rows()


def _sized(table: DataFrame) -> DataFrame:
    """``table``, to be broadcast if it is small; a larger one is left to be joined by its key."""
    return F.broadcast(table) if table.count() <= _SMALL else table


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language in ``docs(text, lang, source)`` by their terms.

    A language keeps the terms that ``least_docs`` of its documents hold. A
    source gives each of them a share p, smoothed by two more occurrences; two
    shares are (p - q)^2 / (p + q) apart. Returns ``lang, source, part, item,
    value, rank``: in part ``pair`` the distance to each other source of the
    language, summed over all kept terms, and in part ``term`` the
    ``top_terms`` terms that the source uses more than its language, by their
    distance. All numbers are whole and exact.

    Most terms are missing from most sources, so their shares are the lowest
    ones there. The sums start from the distance of the lowest shares, add what
    each source's own counts change, and correct that where both sources have
    the term. For these corrections the terms are paths of a tree, source by
    source, with equal beginnings held once.

    Null text, language and source count as empty. Repeated rows count each.
    Sources without kept terms have pairs too. Other columns are ignored.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    with short_batches(docs.sparkSession):
        parts = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(
            _count, "lang string, source string, term string, n long, n_docs long").where(
            "lang is not null and term is not null").repartition("lang", "term")
        # Most terms are rare. Both uses of the parts take the same columns and the filter that the join would add to one
        # of them, so that Spark counts the texts once. The kept terms of a partition are a small table.
        kept = parts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"), F.count("source").alias("parts")).where(
            (F.col("n_docs") >= least_docs) & (F.col("parts") > 0)).drop("n_docs", "parts")
        counts = checkpoint(parts.join(kept.hint("shuffle_hash"), ["lang", "term"]).groupBy(
            "lang", "term", "lang_n", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    langs = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = checkpoint(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"]).withColumn("low", _share("0", "total", "terms")))
    shares = counts.join(_sized(sources), ["lang", "source"]).select(
        "lang", "source", "term", "low", _share("n", "total", "terms").alias("share"),
        _share("lang_n", "lang_total", "terms").alias("lang_share"))

    others = _sized(sources.select("lang", F.col("source").alias("item"), F.col("low").alias("item_low"), "terms"))
    lowest = sources.select("lang", "source", "low").join(others, "lang").select(
        "lang", "source", "item", F.coalesce(F.col("terms") * _far("low", "item_low"), F.lit(0)).alias("value"))
    alone = shares.groupBy("lang", "source", "share", "low").agg(F.count("*").alias("times")).join(others, "lang").groupBy(
        "lang", "source", "item").agg(F.sum(F.col("times") * (_far("share", "item_low") - _far("low", "item_low"))).alias("value"))
    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "low"))).alias("path"))
    both = paths.groupBy("lang", "path").agg(F.count("*").alias("times")).repartitionByRange("lang", "path").sortWithinPartitions(
        "lang", "path").select("lang", "path.source", "path.share", "path.low", "times").mapInArrow(
        _correct, "lang string, source string, item string, value long")
    changes = alone.unionByName(both)
    turned = changes.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = lowest.unionByName(changes).unionByName(turned).where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    terms = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), _far("share", "lang_share").alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).unionByName(pairs.withColumn("rank", rank))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
