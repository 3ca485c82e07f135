"""Licence notices inside documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.containment import CONTAINMENT, best_windows, find_windows
from tillroll.llm.text import word_list
from tillroll.sources.export import read_table

_GNU = (
    ("GPL-2.0", "GNU General Public License", "2", "June 1991", "1989, 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007", "2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999", "1991, 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007", "2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007", "2007"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_CONDITIONS = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Notices by which texts state their licence, and the openings of full licences: SPDX identifier, wording, and
# the phrases of up to five words that tell it from licences with almost the same wording.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ()),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", ()),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION", ("Version 2.0 January 2004",)),
    ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED AS IS", ("hereby granted the software",)),
    # The opening alone does not say which conditions follow.
    ("BSD", _BSD, ()),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED BY", ("the distribution this software",)),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} 3. {_BSD_NAMES}", ("distribution 3 neither",)),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_NAMES}", ("distribution neither",)),
    ("BSD-4-Clause", f"{_BSD_CONDITIONS} 3. All advertising materials mentioning features or use of this software must display "
                     "the following acknowledgement", ("all advertising materials",)),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.", ()),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
                "to this software to the public domain worldwide.", ("to the public domain",)),
    ("CC0-1.0", "CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES.",
     ("CC0 1.0 Universal",)),
    ("CC0-1.0", "Licensed under CC0 1.0.", ()),
    *((f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
       ("Commons Attribution", f"{name.split('-')[-1]} {version}", *([name] if "-" in name else [])))
      for code, name in _CREATIVE_COMMONS for version, scope in (("4.0", "International"), ("3.0", "Unported"))),
    *((f"CC-{code}-{version}", f"Licensed under CC {code} {version}.", ())
      for code, _ in _CREATIVE_COMMONS for version in ("4.0", "3.0")),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
     ("Public License 2.0",)),
    *((license, f"This work is licensed under the {name}, version {version}.", (name, f"version {version}"))
      for license, name, version, *_ in _GNU),
    *((license, "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
                "later version", (name, f"version {version} of"))
      for license, name, version, *_ in _GNU),
    *((license, f"{name} Version {version}, {date} Copyright (C) {years} Free Software Foundation, Inc.", (name, f"version {version} {date.split()[0]}"))
      for license, name, version, date, years in _GNU),
    # Without a version, any version may be chosen.
    ("GPL-1.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation", ("GNU General Public License",)),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.",
     ("hereby granted provided that",)),
    ("MIT", "Released under the MIT License.", ()),
    ("MIT", _MIT, ()),
    ("MIT-0", f"{_MIT} (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to "
              "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
              "to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED AS IS", ("do so the software",)),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", ("Version 1.1",)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("v. 2.0",)),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity",
     ("License Version 2.0",)),
    ("Unlicense", "This is free and unencumbered software released into the public domain.", ()),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software.", ("will the authors be held",)),
)

SPDX_TAG = "(?i)SPDX-License-Identifier:"
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
SPDX_EXPRESSION = rf"^[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"


def notice_table(spark: SparkSession, notices=NOTICES) -> DataFrame:
    """Notices ``(license, text, marks)`` as a table."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"),
                 F.array(*map(F.lit, marks)).cast("array<string>").alias("marks"))
        for name, text, marks in notices
    ])))


def spdx_tags(docs: DataFrame) -> DataFrame:
    """``(doc_id, license, notice, containment, at)`` of the licences named in SPDX-License-Identifier lines.

    Exceptions after WITH are no licences; "-only", "-or-later" and "+" are left out.
    """
    tagged = docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(SPDX_TAG))
    parts = tagged.select("doc_id", F.split("text", SPDX_TAG).alias("parts")).select("doc_id", "parts", F.posexplode("parts").alias("n", "part"))
    before = F.aggregate(F.slice("parts", 1, F.col("n")), F.lit(0), lambda total, part: total + F.size(word_list(part)))
    named = parts.where("n > 0").select(
        "doc_id", F.regexp_extract("part", SPDX_EXPRESSION, 1).alias("expression"), (before + 3 * (F.col("n") - 1)).alias("at")
    ).where("expression != ''")
    licenses = F.split(F.regexp_replace("expression", r"[()]|\s+WITH\s+\S+", ""), r"\s+(?:AND|OR)\s+")
    return (
        named.select("doc_id", F.explode(licenses).alias("license"), "expression", "at")
        .groupBy("doc_id", F.regexp_replace("license", r"(?i)(?:-only|-or-later|\+)$", "").alias("license"),
                 F.concat(F.lit("SPDX-License-Identifier: "), "expression").alias("notice"))
        .agg(F.lit(1.0).alias("containment"), F.min("at").alias("at"))
    )


def without_lesser_matches(windows: DataFrame) -> DataFrame:
    """``windows`` but for those that lie half or more within a better match of another notice."""
    match = F.struct("found", "containment", "item", "at", "end", "window")

    def outdone(m):
        return lambda n: (
            (n["item"] != m["item"])
            & (F.struct(n["found"], n["containment"], n["item"]) > F.struct(m["found"], m["containment"], m["item"]))
            & (2 * (F.least(m["end"], n["end"]) - F.greatest(m["at"], n["at"])) >= m["end"] - m["at"])
        )

    found = windows.groupBy("id").agg(F.collect_list(match).alias("all"))
    return found.select("id", F.inline(F.filter("all", lambda m: ~F.exists("all", outdone(m)))))


def find_licenses(docs: DataFrame, notices: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, license, notice, containment, at)`` of every notice found in a document.

    Overlapping windows of each document are matched with the notices by
    minimum hashes and then by their five-word shingles, which must hold the
    notice's ``marks``; ``at`` is the word where the notice starts.  Where
    notices overlap, the one with most shingles in common is kept.  Case and
    punctuation do not count.  NULL texts and ids match nothing; repeated rows
    add nothing.  Notices need five words or more to be found inside longer
    texts; SPDX-License-Identifier lines are read as they are.
    """
    named = notices.withColumn("item", F.xxhash64("text"))
    windows = find_windows(
        docs.select(F.col("doc_id").alias("id"), "text"), named.select("item", "text", "marks"), containment=containment
    )
    names = named.select("item", "license", F.col("text").alias("notice")).distinct()
    found = best_windows(without_lesser_matches(windows)).join(names, "item")
    return found.select(F.col("id").alias("doc_id"), "license", "notice", "containment", "at").unionByName(spdx_tags(docs))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice found in a document."""
    return find_licenses(read_table(spark, source_dir, "documents"), notice_table(spark))
