"""Find license notices in documents, in Spark expressions only.

Texts are read through overlapping windows of word shingles.  Each window and each template has
MinHash values, and a shared value in any band retrieves the template for the window; then the
exact share of the template's shingles in the window decides.  Windows are twice as long as the
templates they look for and start half a window apart, so every notice lies whole in one of them.  Such a window is at least a third
like its template, and with 32 bands of one value a notice is missed less than once in 400,000.
Notices of fewer words than a shingle are one shingle of their own length.

Related notices share most of their words.  Where all that speaks for one belongs to another that
fits better, only the better one is reported.

Only shingles that occur in some template can count, so documents and windows without any are
left out before the costly part; this changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 32

# Licenses by the identifier that a file names with "SPDX-License-Identifier:".
IDENTIFIERS = ["AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
               "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense"]

# Notices by which works name their license, and the titles of full license texts.  Those of the GNU licenses begin late enough that a
# notice of another license or version of the family lacks more than the containment allows.
NOTICES = {
    "AGPL-3.0-header": "under the terms of the GNU Affero General Public License as published by the Free Software "
                       "Foundation, either version 3 of the License",
    "AGPL-3.0-text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "AGPL-header": "redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License. You may obtain a copy of the License at",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                       "REPRODUCTION, AND DISTRIBUTION",
    "BSD-header": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-4.0-header": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-SA-4.0-header": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0-header": "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "EPL-2.0-header": "made available under the terms of the Eclipse Public License v. 2.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0-header": "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                      "either version 2 of the License",
    "GPL-2.0-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-header": "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                      "either version 3 of the License",
    "GPL-3.0-text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "GPL-header": "redistribute it and/or modify it under the terms of the GNU General Public License",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1-header": "under the terms of the GNU Lesser General Public License as published by the Free Software "
                       "Foundation; either version 2.1 of the License",
    "LGPL-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-header": "under the terms of the GNU Lesser General Public License as published by the Free Software "
                       "Foundation, either version 3 of the License",
    "LGPL-3.0-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-header": "redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MIT-licensed": "Licensed under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
} | {f"{name}-identifier": f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS}


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[0-9a-z]+"), F.lit(0))


def _shingles(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash of every run of ``size`` words; a shorter text is one shingle."""
    last = F.greatest(F.size(words) - (size - 1), F.least(F.size(words), F.lit(1)))
    return F.transform(F.filter(F.sequence(F.lit(0), last), lambda i: i < last),
                       lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))


def _min_hashes(shingles: str) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(band, s))).alias("value")))


def _anchors(notices: dict[str, str], containment: float) -> list[str]:
    """Words of which every text that contains enough of a notice has at least one.

    The shingles around a notice's anchors are more than it may lack.
    """
    anchors: set[str] = set()
    for notice in notices.values():
        words = re.findall("[0-9a-z]+", notice.lower())
        runs = [set(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]
        chosen: set[str] = set()
        for word in sorted(set(words), key=lambda w: (w not in anchors, -len(w), w)):
            if sum(bool(r & chosen) for r in runs) > (1 - containment) * len(runs) + 1e-9:
                break
            chosen.add(word)
        anchors |= chosen
    return sorted(anchors)


def _windows(shingles: Column, hits: Column, span: int) -> Column:
    """The windows, two spans long and starting at every span, that hold any of the ``hits``."""
    at = F.transform(hits, lambda i: F.floor(i / span).cast("int"))
    starts = F.array_union(at, F.filter(F.transform(at, lambda w: w - 1), lambda w: w >= 0))
    return F.transform(starts, lambda w: F.struct(
        F.lit(span).alias("span"), (w * span).alias("start"),
        F.array_distinct(F.slice(shingles, w * span + 1, F.lit(2 * span))).alias("window")))


def license_notices(documents: DataFrame, notices: dict[str, str] | None = None, text: str = "text",
                    containment: float = CONTAINMENT) -> DataFrame:
    """The notices that documents contain: ``doc_id, license, containment, n_windows``.

    A notice counts from ``containment`` of its distinct shingles within one window, the best of
    which is reported, unless a notice that fits better has all the shingles that speak for it.  Notices must have words; texts without any give no rows, and neither do
    null ones.  Rows that share a doc_id are one document.
    """
    notices = NOTICES if notices is None else notices
    spark = documents.sparkSession
    given = F.create_map(*(F.lit(x) for pair in notices.items() for x in pair))
    templates = (spark.range(1).select(F.explode(given).alias("license", "text"))
                 .select("license", F.array_distinct(_with(_words(F.col("text")), lambda words: _shingles(words))).alias("template"))
                 .filter(F.size("template") > 0))
    known = sorted({s for row in templates.collect() for s in row["template"]})  # as many as the notices have words
    anchors = "|".join(_anchors(notices, containment)) or "(?!)"
    templates = templates.withColumn("span", F.size("template"))  # notices of one length share windows
    spans = sorted(r["span"] for r in templates.select("span").distinct().collect())

    short = sorted({n for n in (len(re.findall("[0-9a-z]+", notice.lower())) for notice in notices.values()) if 0 < n < SHINGLE_WORDS})

    def short_windows(words: Column, size: int) -> Column:
        return F.filter(F.transform(_shingles(words, size), lambda s, i: F.when(s.isin(known), F.struct(
            F.lit(1).alias("span"), i.alias("start"), F.array(s).alias("window")))), lambda window: window.isNotNull())

    none = F.array().cast("array<struct<span:int,start:int,window:array<long>>>")
    windows = _with(_words(F.col(text)), lambda words: _with(_shingles(words), lambda shingles: _with(
        F.filter(F.transform(shingles, lambda s, i: F.when(s.isin(known), i)), lambda i: i.isNotNull()),
        lambda hits: F.concat(none, *(_windows(shingles, hits, n) for n in spans), *(short_windows(words, n) for n in short)))))
    windows = (documents.filter(F.lower(text).rlike(anchors)).select("doc_id", F.explode(windows).alias("at"))
               .select("doc_id", "at.*"))
    retrieved = (windows.withColumn("hash", F.explode(_min_hashes("window")))
                 .join(F.broadcast(templates.withColumn("hash", F.explode(_min_hashes("template")))), ["span", "hash"])
                 .withColumn("shared", F.array_intersect("template", "window"))
                 .withColumn("containment", F.size("shared") / F.size("template")).filter(F.col("containment") >= containment))
    found = retrieved.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.count_distinct("start").alias("n_windows"),
        F.array_distinct(F.flatten(F.collect_set("shared"))).alias("shared"), F.first("template").alias("template"))
    # As many to a document as there are notices.
    all_found = F.collect_list(F.struct("license", "containment", "n_windows", "shared", "template"))
    best = F.filter("found", lambda x: ~F.exists("found", lambda y: (y["containment"] > x["containment"])
                                                 & (F.size(F.array_except(x["shared"], y["template"])) == 0)))
    return (found.groupBy("doc_id").agg(all_found.alias("found")).select("doc_id", F.inline(best))
            .select("doc_id", "license", "containment", "n_windows"))


def documents_with_licenses(spark, base_dir: str) -> DataFrame:
    """Every license notice found in the documents."""
    return license_notices(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
