"""Find licence notices in texts with MinHash bands and exact verification.

Texts are cut into overlapping windows of eight words, one every four words.
A window's sketch holds the minimum of its word pairs' hashes under eight
orders, each a band of its own. Notices are cut into pieces of five words
with the same sketches. A piece that a text quotes lies whole in some window
and makes up at least four of its seven word pairs, so at least one band
agrees with a probability of 1 - (3/7)**8, or 99.9 %; longer notices have
several pieces. Every candidate is then verified exactly: the share of the
notice's word pairs that the windows at that place contain.

Short notices, such as a licence's name and version, would drown in windows
of that size. They are sketched by their first one or two word pairs, and
texts by windows of just as many, one at every word. Such a window and the
start of a quoted notice hold the same pairs, so their bands always agree. No
word of a short notice may be missing: the words that follow are compared one
by one. SPDX tags name their licences themselves and need no list.

Only built-in functions are used. The windows are made, sketched and looked
up in one pass over each text; only word pairs of candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.license_texts import LICENSE_TEXTS

WINDOW_WORDS = 8
STEP_WORDS = 4
PIECE_WORDS = 5
# Share of a notice's word pairs that a text must contain.
MIN_CONTAINMENT = 0.9
# Word pairs that a window must share with a notice; a single one is mostly chance ("of the").
MIN_SHARED = 2
# Words within which all windows of one notice begin, counted from the notice's start.
NEAR = 32

# One number per band; a band's order is that of the hashes after an exclusive or with it.
BANDS = tuple((k << 61) - (1 << 63) ^ 0x0F1E2D3C4B5A6978 for k in range(8))

RESERVED = "LicenseRef-All-Rights-Reserved"

# Names that leave no doubt by themselves.
_FULL_NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache License v2.0", "Apache Software License 2.0", "Apache Software License Version 2.0"],
    "Apache-1.1": ["Apache License 1.1", "Apache License Version 1.1", "Apache Software License Version 1.1"],
    "BSD-2-Clause": ["Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["New BSD License", "Modified BSD License", "Revised BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License Version 1.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License Version 1.1", "Mozilla Public License v. 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License v. 2.0", "Mozilla Public License v2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License v 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License v 2.0"],
    "EUPL-1.2": ["European Union Public License 1.2", "European Union Public License v. 1.2", "European Union Public License Version 1.2"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License Version 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License Version 1.1"],
    "ODbL-1.0": ["Open Database License 1.0", "Open Database License v1.0", "Open Data Commons Open Database License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    RESERVED: ["All rights reserved", "All right reserved", "Alle Rechte vorbehalten", "Tous droits réservés", "Todos los derechos reservados", "Reservados todos los derechos"],
}
# Names that mean a licence only next to a word that says so.
_SHORT_NAMES = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache 2.0", "Apache v2.0", "Apache v2", "Apache 2", "ASL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD two-clause", "2-Clause BSD", "two-clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD three-clause", "3-Clause BSD", "three-clause BSD"],
    "ISC": ["ISC"],
    "Zlib": ["zlib"],
    "BSL-1.0": ["Boost 1.0", "BSL 1.0"],
    "MPL-1.1": ["MPL 1.1"],
    "MPL-2.0": ["MPL 2.0", "MPL v2.0", "MPLv2"],
    "EPL-1.0": ["EPL 1.0"],
    "EPL-2.0": ["EPL 2.0", "EPL v2.0"],
    "EUPL-1.2": ["EUPL 1.2"],
    "OFL-1.1": ["OFL 1.1"],
    "ODbL-1.0": ["ODbL", "ODbL 1.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0"],
    "WTFPL": ["WTFPL"],
}
_USES = ("{} License", "License {}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "Available under the {}", "under the terms of the {}")


def _gnu_names() -> Iterator[tuple[str, str]]:
    """Full and short names of the GNU licences, whose versions are written in many ways."""
    for short, kind, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
        for version in versions:
            for sign in ("version ", "v", "v. ", ""):
                for name in (f"GNU {kind}General Public License", f"GNU {kind}General Public License ({short})", f"GNU {short}", short):
                    yield f"{short}-{version if '.' in version else version + '.0'}", f"{name} {sign}{version}"
            yield f"{short}-{version if '.' in version else version + '.0'}", f"GNU {short}v{version}"
            yield from ((f"{short}-{version if '.' in version else version + '.0'}", use.format(f"{short}v{version}")) for use in _USES)


def _creative_commons_names() -> Iterator[tuple[str, str]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
    kinds |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    for code, name in kinds.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            for spelling in {name, name.replace("ShareAlike", "Share Alike").replace("NonCommercial", "Non-Commercial").replace("NoDerivatives", "NoDerivs")}:
                yield from ((f"CC-{code}-{version}", f"Creative Commons {spelling} {middle}{version}") for middle in ("", "License ", "International "))
            yield f"CC-{code}-{version}", f"CC {code} {version}"


def _names() -> list[tuple[str, str]]:
    """``(license, wording)`` of every name, in both spellings of the word licence."""
    found = [(key, name) for key, names in _FULL_NAMES.items() for name in names]
    found += [(key, use.format(name)) for key, names in _SHORT_NAMES.items() for name in names for use in _USES]
    found += [*_gnu_names(), *_creative_commons_names()]
    return sorted({(key, text) for key, name in found for text in (name, name.replace("License ", "Licence ").removesuffix("License") + "Licence" * name.endswith("License"))})


# Common licence notices, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    *LICENSE_TEXTS.items(),
    *_names(),
)

_TAG = "SPDX-License-Identifier:"
# The licences of a tag's expression, one match each; exceptions after WITH are no licences.
_TAG_LICENSE = r"\G(?:^[ \t(]*|[ \t)]+(?:AND|OR|and|or)[ \t(]+)([A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?)\+?(?:[ \t]+(?:WITH|with)[ \t]+[A-Za-z0-9.-]*[A-Za-z0-9])?"


def notices(spark: SparkSession, entries=NOTICES) -> DataFrame:
    """``(license, notice)`` rows; ``entries`` may be any such list."""
    return spark.createDataFrame(list(entries), "license string, notice string")


def _split_words(text) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _with_pairs(rows: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``pairs``, the hashes of all neighbouring pairs of words, in order; words are lower-case letters and digits."""
    # Never null: Spark would otherwise test the pairs for null before making them, splitting the text again for every word.
    words = rows.select(*keep, _split_words(F.coalesce(text, F.lit(""))).alias("words"))
    but_last = F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    return words.select(*keep, F.transform(but_last, lambda w, k: F.xxhash64(w, F.get("words", k + 1))).alias("pairs"))


def _sketches(rows: DataFrame, size: int, step: int, keep: list[str]) -> DataFrame:
    """One row per band of every window of ``size`` words, from rows with all word ``pairs`` of a text.

    ``at`` is the window's first word, ``own`` its pairs and ``band`` their
    minimum in one order. A text's pairs are read in place, and ``own`` is cut
    out only for bands that are used, so long texts cost no more per word than
    short ones.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("pairs") - 1, F.lit(0)), F.lit(step)))
    windows = rows.select(*keep, "pairs", starts.alias("at"))
    # One short expression for all orders: written out for each, it is too long for Java to compile.
    windows = windows.select(*keep, "pairs", "at", F.explode(F.array(*map(F.lit, BANDS))).alias("order"))
    lowest = F.least(*[F.get("pairs", F.col("at") + k).bitwiseXOR(F.col("order")) for k in range(size - 1)])
    return windows.select(*keep, "at", F.slice("pairs", F.col("at") + 1, size - 1).alias("own"), lowest.alias("band"))


def _short_bands(first, second) -> tuple[Column, Column]:
    """The MinHash of a window of one word pair and of a window of two, each in an order of its own."""
    return first.bitwiseXOR(F.lit(BANDS[0])), F.least(first.bitwiseXOR(F.lit(BANDS[1])), second.bitwiseXOR(F.lit(BANDS[1])))


def _quoted(texts: DataFrame, short: DataFrame) -> DataFrame:
    """``(doc_id, license, start)`` wherever a text has all word ``pairs`` of a short notice in a row."""
    one, two = _short_bands(F.get("pairs", F.lit(0)), F.get("pairs", F.lit(1)))
    short = short.withColumn("band", F.when(F.size("pairs") == 1, one).otherwise(two))
    # Every word is looked up in compiled code; no window is cut out of a text before its band is found.
    places = F.explode(F.sequence(F.lit(0), F.greatest(F.size("pairs") - 1, F.lit(0))))
    windows = texts.select("doc_id", F.col("pairs").alias("text"), places.alias("start"))
    bands = F.array(*_short_bands(F.get("text", F.col("start")), F.get("text", F.col("start") + 1)))
    candidates = windows.select("doc_id", "text", "start", F.explode(bands).alias("band")).join(F.broadcast(short), "band")
    return candidates.where(F.slice("text", F.col("start") + 1, F.size("pairs")) == F.col("pairs")).select("doc_id", "license", "start")


def _tagged(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``(doc_id, license, start)`` of SPDX tags; known licences are spelled as in ``templates``."""
    parts = docs.where(F.lower("text").contains(_TAG.lower())).select("doc_id", F.split("text", f"(?i){_TAG}").alias("parts"))
    parts = parts.withColumn("tags", F.transform(F.slice("parts", 2, F.size("parts")), lambda p: F.regexp_extract_all(p, F.lit(_TAG_LICENSE), F.lit(1))))
    tags = parts.select("doc_id", "parts", "tags", F.explode(F.array_distinct("tags")).alias("tag"))
    before = F.array_join(F.slice("parts", 1, F.array_position("tags", F.col("tag")).cast("int")), f" {_TAG} ")
    named = tags.select("doc_id", F.size(_split_words(before)).alias("start"), F.explode("tag").alias("name"))
    named = named.where(~F.upper("name").isin("NONE", "NOASSERTION")).withColumn("name", F.regexp_replace("name", "(?i)-(only|or-later)$", ""))
    known = templates.groupBy(F.lower("license").alias("key")).agg(F.min("license").alias("license"))
    return named.join(F.broadcast(known), F.lower("name") == F.col("key"), "left").select("doc_id", F.coalesce("license", "name").alias("license"), "start")


def find_licenses(docs: DataFrame, templates: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(doc_id, license, containment, word)``: licences whose notices a document quotes.

    ``templates`` has ``license`` and ``notice`` and must be small enough to
    ship to every task. One row per document and licence, with the best
    containment and the word (from 0) near which the notice begins. Letter
    case and punctuation don't matter. Null and empty texts and notices of
    fewer than two words match nothing. Rows that repeat an id count as one
    document. Licences named by SPDX tags are found whether or not
    ``templates`` has them.
    """
    known = _with_pairs(templates.where(F.col("license").isNotNull()), "notice", ["license", "notice"])
    size = F.size(F.array_distinct("pairs"))
    whole_only = (size - 1) / size < min_containment  # a single missing pair is too much
    short = known.where((size > 0) & whole_only).select("license", "pairs").distinct()
    known = known.where((size > 0) & ~whole_only)
    pieces = _sketches(known, PIECE_WORDS, PIECE_WORDS - 1, ["license", "notice"])
    whole = pieces.groupBy("license", "notice").agg(F.array_distinct(F.flatten(F.collect_set("own"))).alias("all"))
    pieces = pieces.select("license", "notice", F.col("at").alias("offset"), "band").distinct().join(whole, ["license", "notice"])

    texts = _with_pairs(docs, "text", ["doc_id"])
    hits = _sketches(texts, WINDOW_WORDS, STEP_WORDS, ["doc_id"]).join(F.broadcast(pieces), "band")
    shared = hits.select(
        "doc_id", "license", "notice", (F.col("at") - F.col("offset")).alias("start"), F.size("all").alias("size"), F.array_intersect("all", "own").alias("common")
    )
    shared = shared.where(F.size("common") >= MIN_SHARED).withColumn("pair", F.explode("common"))
    # Windows of one notice begin within a few words of each other; of two overlapping grids, one has them together.
    grid = F.explode(F.array(F.floor(F.col("start") / NEAR) * 2, F.floor((F.col("start") + NEAR // 2) / NEAR) * 2 + 1))
    places = shared.withColumn("place", grid).groupBy("doc_id", "license", "notice", "size", "place", "pair").agg(F.min("start").alias("start"))
    found = places.groupBy("doc_id", "license", "notice", "size", "place").agg((F.count("*") / F.col("size")).alias("containment"), F.min("start").alias("start"))
    best = F.max(F.struct("containment", (-F.col("start")).alias("start")))
    found = found.where(F.col("containment") >= min_containment).select("doc_id", "license", "containment", "start")
    exact = _quoted(texts, short).unionAll(_tagged(docs, templates)).select("doc_id", "license", F.lit(1.0).alias("containment"), "start")
    return found.unionAll(exact).groupBy("doc_id", "license").agg(best.alias("best")).select(
        "doc_id", "license", F.col("best.containment").alias("containment"), F.greatest(-F.col("best.start"), F.lit(0)).alias("word")
    )
