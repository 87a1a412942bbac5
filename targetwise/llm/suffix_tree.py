"""Scoring of texts with a probabilistic suffix tree over their letters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetwise.session import checkpoint

DEPTH = 5
# A letter seen less often than this after a context is no evidence of its own there.
LEAST = 2
# Least gain in log likelihood (nats) for which a context is told apart from its suffix.
GAIN = 8.0
# Observations added to each context for letters never seen after it.
PRIOR = 2.0
# A word with at least this share of all tokens is looked up in memory, any other by a join.
COMMON = 5e-7
# The same for a letter with its context, as a share of all letters.
COMMON_LETTERS = 2e-7
_BLOCK = 1 << 20
_WORDS = 1 << 19
_GROUP = 256
# Slots in which a worker remembers the probability of a letter after its context.
_MEMO = 1 << 22
END = b"\n"
# Log probability of any byte when nothing is known.
_EVEN = -float(np.log(256.0))


def _symbols(words: list[bytes], depth: int) -> Iterator[np.ndarray]:
    """Each symbol of a text with the ``depth`` before it, as one number, the newest in the lowest byte.

    A text is its words, one blank between them and a line end after them;
    before its start there are line ends too.
    """
    letters = np.frombuffer(END * depth + b" ".join(words) + END, np.uint8)
    for i in range(depth, len(letters), _BLOCK):
        part = letters[i - depth : i + _BLOCK].astype(np.int64)
        n = len(part) - depth
        keys = np.zeros(n, np.int64)
        for k in range(depth + 1):
            keys |= part[depth - k : depth - k + n] << (8 * k)
        yield keys


def _count(depth: int):
    """Rows ``(word, gram, n)``: how often each word, and each symbol after its context, occurs in a task's texts."""

    def words_out(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), pa.array(list(words.values()), pa.int64())],
            ["word", "gram", "n"])

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[starts], np.add.reduceat(counts, starts)

    def grams_out(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), _BLOCK):
            k = keys[i : i + _BLOCK]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(k), pa.binary()), pa.array(k), pa.array(counts[i : i + _BLOCK])], ["word", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        waiting, held, parts = [], 0, []
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                tokens = (text.as_py() or b"").lower().split()
                words.update(tokens)
                words[END] += 1
                for keys in _symbols(tokens, depth):
                    waiting.append(keys)
                    held += len(keys)
                if held > _BLOCK:
                    parts.append(np.unique(np.concatenate(waiting), return_counts=True))
                    waiting, held = [], 0
                    if sum(len(k) for k, _ in parts) > 4 * _BLOCK:
                        parts = [merged(parts)]
                        if len(parts[0][0]) > 2 * _BLOCK:
                            yield from grams_out(*parts.pop())
                if len(words) > _WORDS:
                    yield words_out(words)
                    words = Counter()
        if waiting:
            parts.append(np.unique(np.concatenate(waiting), return_counts=True))
        if parts:
            yield from grams_out(*merged(parts))
        if words:
            yield words_out(words)

    return run


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class _Scorer:
    """Log probability of texts as far as ``grams`` holds their letters, and the letters that it does not hold.

    Letters met before in the same context are remembered.
    """

    def __init__(self, grams: np.ndarray, log_p: np.ndarray, depth: int):
        self.grams, self.log_p, self.depth = grams, log_p, depth
        self.keys, self.values = np.empty(0, np.int64), np.empty(0)

    def __call__(self, texts: list[list[bytes]]) -> tuple[np.ndarray, list[np.ndarray]]:
        totals, others, parts, owners, held = np.zeros(len(texts)), [[] for _ in texts], [], [], 0
        for i, words in enumerate(texts):
            for keys in _symbols(words, self.depth):
                parts.append(keys)
                owners.append(i)
                held += len(keys)
            if held >= _BLOCK // 4 or i == len(texts) - 1:
                starts, keys = np.cumsum([0, *map(len, parts[:-1])]), np.concatenate(parts)
                values = self._look_up(keys)
                missing = np.flatnonzero(np.isnan(values))
                np.add.at(totals, owners, np.add.reduceat(np.nan_to_num(values), starts))
                for owner, left in zip(owners, np.split(keys[missing], np.searchsorted(missing, starts[1:]))):
                    others[owner].append(left)
                parts, owners, held = [], [], 0
        return totals, [np.concatenate(left) for left in others]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            # Made in the task, so that this memory is not sent there.
            self.keys, self.values = np.full(_MEMO, -1, np.int64), np.zeros(_MEMO)
        slots = (keys * 0x1E3779B97F4A7C15 >> 42) & (_MEMO - 1)
        values, miss = self.values[slots], np.flatnonzero(self.keys[slots] != keys)
        if len(miss):
            new, first, which = np.unique(keys[miss], return_index=True, return_inverse=True)
            place, known = _find(self.grams, new)
            found = np.where(known, self.log_p[place] if len(self.log_p) else 0.0, np.nan)
            values[miss] = found[which]
            # Of keys that share a slot, the last one stays.
            at, last = np.unique(slots[miss[first]][::-1], return_index=True)
            self.keys[at], self.values[at] = new[::-1][last], found[::-1][last]
        return values


def _last(k: int) -> Column:
    """The symbol of ``gram`` with the ``k`` before it."""
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1))


def grow(grams: DataFrame, depth: int = DEPTH, gain: float = GAIN, prior: float = PRIOR) -> list[DataFrame]:
    """Suffix tree of ``grams(gram, n)``, one table for each context length, shortest first.

    Each has ``gram, n, log_p`` for every symbol seen after a context of that
    length, whatever its count, and in one row of each context that is told
    apart from its suffix, ``context`` and ``rest``. There, a symbol seen
    ``LEAST`` times has its share of all observations and ``prior`` more. What
    is left goes to all other symbols, in proportion to their probability
    after the shorter context (``rest`` is the log of that factor), so all add
    up to 1. After other contexts, symbols are as likely as after the suffix.
    """
    levels: list[DataFrame] = []
    after = Window.partitionBy("context")
    own = F.col("n") >= LEAST
    for k in range(depth + 1):
        level = grams if k == depth else grams.groupBy(_last(k).alias("gram")).agg(F.sum("n").alias("n"))
        if k:
            shorter = levels[-1].select(F.col("gram").alias("suffix"), F.col("log_p").alias("below"))
            level = level.withColumn("suffix", _last(k - 1)).join(shorter, "suffix")
        else:
            level = level.withColumn("below", F.lit(_EVEN))
        of = lambda x: F.coalesce(F.sum(F.when(own, x)).over(after), F.lit(0.0))
        level = level.withColumn("context", F.shiftright("gram", 8)).select(
            "gram", "n", "below", "context", (F.sum("n").over(after) + prior).alias("total"), of(F.col("n")).alias("kept"),
            of(F.exp("below")).alias("covered"), of(F.col("n") * (F.log("n") - F.col("below"))).alias("gain"),
            (F.col("gram") == F.max("gram").over(after)).alias("last"))
        told = F.col("gain") - F.col("kept") * F.log("total") >= gain if k else F.lit(True)
        rest = F.log((1 - F.col("kept") / F.col("total")) / F.greatest(1 - F.col("covered"), F.lit(1e-9)))
        log_p = F.when(~told, F.col("below")).when(own, F.log(F.col("n") / F.col("total"))).otherwise(F.col("below") + rest)
        levels.append(checkpoint(level.select(
            "gram", "n", log_p.alias("log_p"), F.when(told & F.col("last"), F.col("context")).alias("context"),
            F.when(told & F.col("last"), rest).alias("rest"))))
    return levels


def look_up(levels: list[DataFrame], grams: DataFrame) -> DataFrame:
    """Add ``log_p`` to ``grams(gram)``, symbols with their contexts, whether the tree has seen them or not."""
    found = grams.select("gram", F.lit(_EVEN).alias("log_p"))
    for k, level in enumerate(levels):
        seen = level.select(F.col("gram").alias("own"), F.col("log_p").alias("own_log_p"))
        contexts = level.where("context is not null").select("context", "rest")
        if k < 2:
            # At most 65,536 rows, each met by many symbols.
            seen, contexts = F.broadcast(seen), F.broadcast(contexts)
        found = found.withColumns({"own": _last(k), "context": F.shiftright(_last(k), 8)}).join(seen, "own", "left").join(
            contexts, "context", "left").select(
            "gram", F.coalesce("own_log_p", F.col("log_p") + F.coalesce("rest", F.lit(0.0))).alias("log_p"))
    return found


def score_texts(docs: DataFrame, training: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every row of ``docs(doc_id, text)`` under a model of ``training(text)``.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score``, and drops ``text``. Only A-Z change case and only ASCII white
    space separates words; the end of a text is a token too.

    ``score`` comes from a suffix tree over letters, so it also judges unseen
    words. A context of up to ``depth`` bytes stays in the tree if what follows
    it differs enough from what follows its suffix. The tree covers all training
    texts and grows with them, as a table. ``base_score`` is the words' own
    frequency with 0.1 added to each count. Common words, at most
    ``1 / COMMON``, and common letters with their contexts, at most
    ``1 / COMMON_LETTERS``, are looked up in memory, the others by a join.

    A null text counts as empty and consists of its end. Without training
    texts every base score is 0. Repeated rows each get a score.
    """
    counts = training.select("text").mapInArrow(_count(depth), "word binary, gram long, n long")
    counts = checkpoint(counts.groupBy("word", "gram").agg(F.sum("n").alias("n")))
    words = counts.where("word is not null").select("word", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = words.where(F.col("n") >= tokens * COMMON).toPandas()
    common = dict(zip(map(bytes, often["word"]), np.log10(often["n"].to_numpy(float) + 0.1).tolist()))

    levels = grow(counts.where("gram is not null").select("gram", "n"), depth)
    letters = levels[0].agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    top = levels[-1].where(F.col("n") >= letters * COMMON_LETTERS).select("gram", "log_p").toArrow().sort_by("gram")
    scorer = _Scorer(top["gram"].to_numpy(), top["log_p"].to_numpy(), depth)

    @F.arrow_udf("n_tokens long, n_common long, common double, rare array<binary>, score double, grams array<long>")
    def of(column: pa.Array) -> pa.Array:
        rows = []
        for i in range(0, len(column), _GROUP):
            texts = [(text.as_py() or b"").lower().split() for text in column[i : i + _GROUP].cast(pa.binary())]
            for parts, log_p, grams in zip(texts, *scorer(texts)):
                parts.append(END)
                values = list(map(common.get, parts))
                rare = [w for w, v in zip(parts, values) if v is None]
                rows.append((len(parts), len(parts) - len(rare), sum(filter(None, values)), rare, log_p, grams))
        kinds = [("n_tokens", pa.int64()), ("n_common", pa.int64()), ("common", pa.float64()),
                 ("rare", pa.list_(pa.binary())), ("score", pa.float64()), ("grams", pa.list_(pa.int64()))]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds)], [n for n, _ in kinds])

    others = [c for c in docs.columns if c != "text"]
    scored = checkpoint(docs.select(*others, of("text").alias("lm")).withColumn("lm_row", F.monotonically_increasing_id()))
    rare = scored.select("lm_row", F.explode("lm.rare").alias("word")).join(words, "word", "left").groupBy("lm_row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare"))
    grams = scored.select("lm_row", F.explode("lm.grams").alias("gram"))
    seen = levels[-1].select("gram", "log_p")
    unseen = look_up(levels, grams.select("gram").distinct().join(seen, "gram", "left_anti"))
    other = grams.join(seen.union(unseen), "gram").groupBy("lm_row").agg(F.sum("log_p").alias("other_letters"))
    norm = float(np.log10(tokens + 0.1 * (distinct + 1)))
    return scored.join(rare, "lm_row", "left").join(other, "lm_row", "left").select(
        *others, "lm.n_tokens", (F.col("lm.n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("lm.common") + F.coalesce("rare", F.lit(0.0)) - F.col("lm.n_tokens") * norm).alias("base_score"),
        ((F.col("lm.score") + F.coalesce("other_letters", F.lit(0.0))) / float(np.log(10))).alias("score"))
