"""License notices in texts, found by MinHash bands over text windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices by which works name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-grant": "You may not use this file except in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "ISC-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}
# Opening lines of whole license texts.
NOTICES |= {
    "Apache-2.0-text": "Apache License Version 2.0, January 2004",
    "GPL-2.0-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0-text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0-text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0-text": "Mozilla Public License Version 2.0",
    "EPL-2.0-text": "Eclipse Public License - v 2.0",
    "BSL-1.0-text": "Boost Software License - Version 1.0 - August 17th, 2003",
}
# Headers of the GNU licenses, by name and version.
_GNU = ("{program} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
for _short, _name, _versions in (
    ("GPL", "General Public License", ("2", "3")), ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
):
    for _version in _versions:
        NOTICES[f"{_short}-{_version if '.' in _version else _version + '.0'}-or-later"] = _GNU.format(
            program="This library" if _short == "LGPL" else "This program", name=_name, version=_version)
# Creative Commons licenses by their full names.
for _short, _name in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    NOTICES[f"CC-{_short}-4.0-name"] = f"licensed under a Creative Commons {_name} 4.0 International License."
    NOTICES[f"CC-{_short}-3.0-name"] = f"licensed under a Creative Commons {_name} 3.0 Unported License."
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Shingles in a text window, and how far apart windows start.
WINDOW = 4
STRIDE = 2


def _with_bands(texts: DataFrame, stride: int) -> DataFrame:
    """Replace ``text`` by ``s``, the hashes of all runs of ``SHINGLE_WORDS`` words, and their bands ``low`` and ``high``.

    Words are letters and digits in lower case. A band holds one MinHash value
    per window of ``WINDOW`` runs, windows being ``stride`` apart. Each step is
    a column of its own, so that it is computed once per text.
    """
    others = [c for c in texts.columns if c != "text"]
    parts = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    words = texts.select(*others, F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w)).alias("w"))
    runs = words.select(*others, F.when(F.size("w") >= SHINGLE_WORDS, F.transform(
        F.slice("w", F.lit(1), F.size("w") - (SHINGLE_WORDS - 1)),
        lambda _, i: F.xxhash64(*[F.get("w", i + k) for k in range(SHINGLE_WORDS)]))).alias("s"))

    def band(pick) -> Column:
        starts = F.sequence(F.lit(0), F.size("s") - WINDOW, F.lit(stride))
        return F.when(F.size("s") >= WINDOW, F.transform(starts, lambda i: pick(*[F.get("s", i + k) for k in range(WINDOW)])))

    return runs.withColumns({"low": band(F.least), "high": band(F.greatest)})


def _templates(spark: SparkSession, notices: Mapping[str, str]) -> list[dict]:
    """Shingles of each notice and its value in each band, for windows at every place."""
    found = [r.asDict() for r in _with_bands(spark.createDataFrame(list(notices.items()), "license string, text string"), 1).collect()]
    if short := [r["license"] for r in found if not r["s"]]:
        raise ValueError(f"notices of under {SHINGLE_WORDS} words: {', '.join(short)}")
    return found


def _longs(values) -> Column:
    return F.array(*[F.lit(v) for v in sorted(set(values))]).cast("array<bigint>")


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """License notices in ``docs(doc_id, text)``: ``doc_id, license, word_at, containment``, one row per place.

    Texts and notices are compared by runs of five words. Windows of four such
    runs overlap over the whole text; the least and the greatest hash of a
    window are its two MinHash bands. A notice has a value in both bands for
    every window within it, so five unchanged runs in a row (nine words) always
    share a value, and windows that are changed in part still do so with a
    probability of at least their resemblance. Notices of fewer runs are
    windows themselves, each run on its own.

    A notice that shares a value is then checked in full: at least
    ``containment`` of its runs must stand within its own length from
    ``word_at``, the number of words before it. Where places overlap, the best
    one is kept, the longer notice if tied.

    Rows without a notice give no result; null texts have none. Repeated rows
    give repeated results; other columns are ignored. ``notices`` maps names to
    texts of at least five words; it goes into the query plan, so it should
    hold hundreds of entries at most.
    """
    known = _templates(docs.sparkSession, notices)
    long = [t for t in known if t["low"]]
    short = [v for t in known if not t["low"] for v in t["s"]]
    templates = F.array(*[F.struct(
        F.lit(t["license"]).alias("license"), F.lit(len(set(t["s"]))).alias("n"), _longs(t["s"]).alias("s"),
        _longs(t["low"] or []).alias("low"), _longs(t["high"] or []).alias("high")) for t in known])
    met = lambda column, values: F.coalesce(F.arrays_overlap(column, _longs(values)), F.lit(False))
    either = lambda low, high, own: met(F.col("low"), low) | met(F.col("high"), high) | met(F.col("s"), own)
    hit = either([v for t in long for v in t["low"]], [v for t in long for v in t["high"]], short)

    def places(t: Column) -> Column:
        share = lambda i: F.size(F.array_intersect(F.slice("s", i + 1, t["n"]), t["s"])) / t["n"]
        starts = F.filter(F.sequence(F.lit(0), F.size("s") - 1), lambda i: F.array_contains(t["s"], F.get("s", i)))
        found = F.transform(starts, lambda i: F.struct(
            share(i).alias("containment"), t["n"].alias("n"), i.alias("word_at"), t["license"].alias("license")))
        return F.filter(found, lambda p: p["containment"] >= containment)

    retrieved = F.filter(templates, lambda t: F.when(F.size(t["low"]) == 0, F.arrays_overlap("s", t["s"])).otherwise(
        F.arrays_overlap("low", t["low"]) | F.arrays_overlap("high", t["high"])))
    better = lambda p, q: (
        (q["word_at"] < p["word_at"] + p["n"]) & (p["word_at"] < q["word_at"] + q["n"])
        & (F.struct(q["containment"], q["n"], -q["word_at"], q["license"])
           > F.struct(p["containment"], p["n"], -p["word_at"], p["license"])))
    best = F.filter("found", lambda p: ~F.exists("found", lambda q: better(p, q)))
    return (
        _with_bands(docs.select("doc_id", "text"), STRIDE)
        .select("doc_id", F.when(hit, F.flatten(F.transform(retrieved, places))).alias("found"))
        .select("doc_id", F.explode_outer(best).alias("p")).where("p is not null")
        .select("doc_id", "p.license", "p.word_at", "p.containment")
    )
