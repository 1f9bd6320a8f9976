"""License notices in documents, retrieved by MinHash bands over text windows.

Documents and notices become hashes of their five-word shingles.  Windows of 16
shingles start at every eighth, so neighbours overlap by half, and each window is
reduced to four minima, which are its bands.  A notice is a candidate if one of
its windows, taken at every offset, shares a band with the document.  Notices too
short for such a window, mostly single lines, are retrieved by single shingles.

An unchanged notice always shares all bands of at least one window.  With a
tenth of a window's shingles changed, one window is missed with a probability of
about 0.1 ** 4, and longer notices have many.  Candidates are verified by the
share of the notice's shingles that the document holds.  Some notices differ in a
few words only, so half of the shingles that tell one from another must be there too.

Everything runs in Spark SQL functions within the scan: nothing is shuffled, and
the notices are constants of the plan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STEP, STEPS_IN_WINDOW = 8, 2
WINDOW = STEP * STEPS_IN_WINDOW
ORDERS = (0x1B873593CC9E2D51, 0x52DCE729A3F1C965, 0x38495AB51F7B62C3, 0x6C8E9CF570932BD7)  # each gives one minimum

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"

# Usual license notices, as published with each license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT permission notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    "GPL program notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "LGPL program notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "AGPL program notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "ISC permission notice": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. ") + BSD_DISCLAIMER,
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}

LGPL_LIBRARY_NOTICE = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.")

# Other names that follow "under (the)" in one-line notices.
NAMES = {
    "Apache-2.0": ("the Apache License 2.0", "the Apache License, Version 2.0", "the Apache 2.0 license", "Apache License 2.0", "Apache-2.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "GPL-3.0": ("the GNU General Public License v3.0", "the GNU General Public License version 3", "the GNU GPL v3", "GPL-3.0"),
    "GPL-2.0": ("the GNU General Public License v2.0", "the GNU General Public License version 2", "the GNU GPL v2", "GPL-2.0"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the MPL 2.0", "MPL-2.0"),
    "MIT": ("the MIT License", "the terms of the MIT License", "an MIT license"),
    "ISC": ("the ISC License", "the terms of the ISC License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "BSD-3-Clause"),
    "BSD": ("the BSD License", "a BSD-style license"),
    "CC-BY-4.0": ("CC BY 4.0", "the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"),
}
GRANTS = ("licensed", "released", "distributed", "available", "published")


def common_notices() -> list[tuple[str, str]]:
    """(name, text) of the usual notices, their one-line variants and whole license texts; a name can have several texts."""
    lines = []
    for name, others in NAMES.items():
        for other in others:
            line = f"under {other}"
            # A run of five words has to hold the whole name, so shorter lines need the word before them.
            short = len(line.replace("-", " ").replace(".", " ").split()) < 5
            lines += [(name, f"{grant} {line}") for grant in GRANTS] if short else [(name, line)]
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [*NOTICES.items(), ("LGPL program notice", LGPL_LIBRARY_NOTICE), *lines, *((f"{path.stem} text", path.read_text(encoding="utf-8")) for path in texts)]


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: hashes of the runs of five words, in order; fewer words make one run.

    What a lambda reads is a column of its own, as it would else be computed for every element.
    """
    words = texts.withColumn("words", F.array_remove(F.split(F.lower("text"), SEPARATORS), ""))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return words.withColumn("shingles", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, 5)))).drop("text", "words")


def _minima(shingles: Column) -> Column:
    """One minimum for each order of the hashes."""
    return F.array(*(F.array_min(F.transform(shingles, lambda h, order=order: h.bitwiseXOR(F.lit(order)))) for order in ORDERS))


def _with_bands(rows: DataFrame) -> DataFrame:
    """Add ``bands``: the minima of all windows of ``shingles``, from those of their halves."""
    last = F.floor((F.size("shingles") - 1) / STEP).cast("int")
    halves = F.when(F.size("shingles") > 0, F.transform(F.sequence(F.lit(0), last), lambda i: _minima(F.slice("shingles", i * STEP + 1, STEP))))
    following = F.concat(F.slice("halves", 2, F.greatest(F.size("halves"), F.lit(0))), F.slice("halves", -1, 1))
    return (rows.withColumn("halves", halves)
            .withColumn("bands", F.flatten(F.zip_with("halves", following, lambda half, other: F.zip_with(half, other, lambda a, b: F.least(a, b)))))
            .withColumn("bands", F.coalesce("bands", F.array().cast("array<bigint>"))).drop("halves"))


def _templates(documents: DataFrame, notices: list[tuple[str, str]]) -> list[tuple[str, list[int], list[int], bool]]:
    """(name, shingles, bands, whether the bands are single shingles) of each notice."""
    rows = documents.sparkSession.createDataFrame(notices, "name string, text string")
    short = F.size("shingles") < WINDOW + STEP
    offsets = F.sequence(F.lit(1), F.greatest(F.size("shingles") - WINDOW + 1, F.lit(1)))
    bands = F.when(short, F.col("shingles")).otherwise(F.flatten(F.transform(offsets, lambda i: _minima(F.slice("shingles", i, WINDOW)))))
    return [tuple(row) for row in _with_shingles(rows).select("name", F.array_distinct("shingles"), F.array_distinct(bands), short).collect()]


def _numbers(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in values)


def _constant(values: Iterable[int]) -> Column:
    return F.expr(f"cast(array({_numbers(values)}) as array<bigint>)")


def license_notices(documents: DataFrame, notices: dict[str, str] | None = None, share: float = 0.8) -> DataFrame:
    """License notices of which a document holds ``share`` or more of the five-word shingles.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``notices`` (text by name) replaces the ``common_notices``.  Returns every
    row's ``doc_id`` and ``notices`` (name, share, and ``word``, the place of the
    first shingle found, from 0); of several texts with one name the first found
    counts.  A-Z count as a-z and punctuation is ignored.  Null and wordless
    texts hold none.
    """
    templates = _templates(documents, common_notices() if notices is None else list(notices.items()))
    sets = [(name, set(shingles)) for name, shingles, _, _ in templates]
    rows = _with_bands(_with_shingles(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))))
    for column, hashes, single in (("lines", "shingles", True), ("windows", "bands", False)):
        known = sorted({band for _, _, bands, short in templates if short == single for band in bands})
        rows = rows.withColumn(column, F.expr(f"filter({hashes}, h -> h in ({_numbers(known or [0])}))"))
    found = defaultdict(list)
    for name, shingles, bands, short in templates:
        held = F.array_intersect("shingles", _constant(shingles))  # in the document's order
        part = F.size(held) / len(shingles)
        distinct = F.lit(True)
        for other, theirs in sets:
            own, common = [shingle for shingle in shingles if shingle not in theirs], len(theirs.intersection(shingles))
            if name != other and own and common >= share * len(shingles) and 2 * common >= len(theirs):
                distinct &= F.size(F.array_intersect(held, _constant(own))) * 2 >= len(own)
        found[name].append(F.when(F.arrays_overlap("lines" if short else "windows", _constant(bands)) & (part >= share) & distinct, F.struct(
            F.lit(name).alias("name"), part.alias("share"), (F.array_position("shingles", F.get(held, F.lit(0))) - 1).alias("word"))))
    return rows.select("doc_id", F.when(F.size("lines") + F.size("windows") > 0, F.array_compact(F.array(
        *(F.coalesce(*texts) for texts in found.values())))).otherwise(
        F.array().cast("array<struct<name:string,share:double,word:bigint>>")).alias("notices"))
