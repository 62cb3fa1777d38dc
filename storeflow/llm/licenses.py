"""Licences of files: from their own text, else from the nearest folder above.

Each paragraph and line of a file is compared with licence notices by the cosine
of their TF-IDF vectors. A folder has a licence if the files that speak for it
agree on one; a file without a notice takes that of the nearest such folder,
which a join over the folders above it finds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.sources.sinks import cut_lineage

#: GNU licences with their versions and the dates on top of their texts.
GNU = [("GPL", "GNU General Public License", {"2.0": "June 1991", "3.0": "29 June 2007"}),
       ("LGPL", "GNU Lesser General Public License", {"2.1": "February 1999", "3.0": "29 June 2007"}),
       ("LGPL", "GNU Library General Public License", {"2.0": "June 1991"}),
       ("AGPL", "GNU Affero General Public License", {"3.0": "19 November 2007"})]
#: Creative Commons licences in full.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
           "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Licence names with the notices that declare them.
WORDED = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    *[(f"{short}-{version}", text.format(name=name, version=version.removesuffix(".0"), date=date))
      for short, name, versions in GNU for version, date in versions.items()
      for text in ("This work is licensed under the {name}, version {version}.", "{name} Version {version}, {date}",
                   "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
                   "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
                   "later version.")],
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
                "this software to the public domain worldwide."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    *[(f"EPL-{version}", f"This program and the accompanying materials are made available under the terms of the Eclipse Public "
                         f"License {mark}{version} which is available at")
      for version, mark in (("1.0", "v"), ("2.0", ""), ("2.0", "v. "))],
    *[(f"CC-{kind}-{version}", text) for kind, name in COMMONS.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for text in (f"Licensed under CC {kind} {version}.",
                   f"This work is licensed under a Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} "
                   "License.")],
]
#: The same with the tag that names a licence in a source file's head.
NOTICES = WORDED + [(name, f"SPDX-License-Identifier: {name}{more}") for name in sorted({n for n, _ in WORDED} | {"BSD-3-Clause"})
                    for more in (("", "-only", "-or-later") if "GPL" in name else ("",))]
#: Names of files that hold the licence of their folder.
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
PARTS = re.compile(r"<[^>]*>|\n\s*\n")
TERMS = re.compile(r"[a-z0-9]+")
#: Words that tell close licences apart, and the name in a tag. A text must have the same ones as the notice.
TELLING = re.compile(r"\b(?:lesser|library|affero|sa|nc|nd|sharealike|noncommercial|noderivatives|noderivs)\b|(?<=identifier: )[\w.+-]+")
#: Versions, which must agree too.
VERSION = re.compile(r"\b(?:version|v\.?|license|cc0|by(?:-[a-z]{2})*|attribution|sharealike|noncommercial|noderivatives|noderivs)"
                     r"\s*(\d{1,2}(?:\.\d+)*)\b")
#: The condition that BSD-3-Clause has and BSD-2-Clause has not.
NO_ENDORSEMENT = re.compile(r"be\s+used\s+to\s+endorse\s+or\s+promote")


def terms_of(text: str) -> Counter:
    return Counter(TERMS.findall(text.lower()))


def telling(text: str) -> frozenset[str]:
    """The words and versions of a text that tell close licences apart; 2.0 is 2."""
    text = text.lower()
    return frozenset([*TELLING.findall(text), *[v.removesuffix(".0") for v in VERSION.findall(text)]])


class Notices:
    """Unit TF-IDF vectors of notices. A term that no notice has weighs as much as one that no file has."""

    def __init__(self, notices: Sequence[tuple[str, str]], files: int, holding: dict[str, int]):
        self.rare = math.log(1 + files) + 1
        vocabulary = {term for _, text in notices for term in terms_of(text)}
        self.weight = {t: math.log((1 + files) / (1 + holding.get(t, 0))) + 1 for t in vocabulary}
        self.notices = [(name, telling(text)) for name, text in notices]
        self.having: dict[str, list[tuple[int, float]]] = {t: [] for t in vocabulary}
        for i, (_, text) in enumerate(notices):
            row = {t: n * self.weight[t] for t, n in terms_of(text).items()}
            size = math.sqrt(sum(x * x for x in row.values()))
            for t, x in row.items():
                self.having[t].append((i, x / size))

    def best(self, text: str | None, least: float) -> tuple[str | None, float]:
        """The notice closest to a paragraph or line, if its cosine is ``least`` or
        more and both name the same version and variant."""
        found = (0.0, "")
        for part in PARTS.split(text or ""):
            for piece in {part, *part.split("\n")} if "\n" in part else (part,):
                terms = terms_of(piece)
                known = {t: n * self.weight[t] for t, n in terms.items() if t in self.weight}
                if not known:
                    continue
                size = math.sqrt(sum(x * x for x in known.values())
                                 + self.rare ** 2 * sum(n * n for t, n in terms.items() if t not in known))
                if math.sqrt(sum(x * x for x in known.values())) < (least - 1e-9) * size:
                    continue  # no cosine is larger than the part of known terms
                own, products = None, [0.0] * len(self.notices)
                for t, x in known.items():
                    for i, y in self.having[t]:
                        products[i] += x * y
                if max(products) < (least - 1e-9) * size:
                    continue
                for (name, marks), product in zip(self.notices, products):
                    cosine = product / size
                    if cosine >= least and (-cosine, name) < (-found[0], found[1]):
                        own = telling(piece) if own is None else own
                        if own == marks:
                            found = (cosine, name)
        if found[1] == "BSD-2-Clause" and NO_ENDORSEMENT.search(text.lower()):
            found = (found[0], "BSD-3-Clause")
        return (found[1], min(found[0], 1.0)) if found[0] else (None, 0.0)


def _folders(path: Column) -> Column:
    """The folders above a path, nearest first; the last is the root, an empty text."""
    steps = F.split(path, "/")
    return F.transform(F.sequence(F.size(steps) - 1, F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))


def licensed_files(files: DataFrame, id_column: str = "file_id", path_column: str = "path", text_column: str = "text",
                   least: float = 0.75, notices: Sequence[tuple[str, str]] = tuple(NOTICES),
                   speaks: Column | None = None) -> DataFrame:
    """``(<id_column>, <path_column>, license, cosine, source, folder)`` for every row.

    ``source`` is ``file`` where the file's own text has a notice with a cosine
    of ``least`` or more, ``folder`` where the licence comes from ``folder``, the
    nearest folder above whose speaking files all name one licence, else null.
    ``speaks`` marks the files that speak for their folder, by default those
    named like LICENSE, COPYING or NOTICE. Of equally close notices the
    alphabetically first counts. Null texts have no notice; files without a path
    inherit nothing; repeated rows each get their result.
    """
    rows = files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"),
                        F.coalesce(F.col(path_column).rlike(LICENSE_FILE) if speaks is None else speaks, F.lit(False)).alias("speaks"))
    vocabulary = sorted({term for _, text in notices for term in terms_of(text)})
    words = F.array_distinct(F.split(F.lower("text"), r"[^a-z0-9]+"))
    holding = {r["term"]: r["count"] for r in rows.select(F.explode(F.array_intersect(
        words, F.array(*map(F.lit, vocabulary)))).alias("term")).groupBy("term").count().collect()}
    known = Notices(notices, rows.count(), holding)

    @F.arrow_udf("struct<license: string, cosine: double>")
    def closest(texts: pa.Array) -> pa.Array:
        found = [known.best(t.as_py(), least) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["license", "cosine"])

    own = cut_lineage(files.sparkSession, rows.select("id", "path", "speaks", closest("text").alias("own")), "licences") \
        .select("id", "path", "speaks", "own.*", _folders(F.col("path"))[0].alias("parent"))
    stated = own.where("speaks and license is not null").groupBy(F.col("parent").alias("folder")) \
        .agg(F.min("license").alias("inherited"), F.max("license").alias("other")).where("inherited = other").drop("other")
    above = own.select("parent").where("parent is not null").distinct() \
        .select("parent", F.posexplode(_folders(F.concat("parent", F.lit("/")))).alias("steps", "folder"))
    nearest = above.join(stated, "folder").groupBy("parent").agg(F.min(F.struct("steps", "folder", "inherited")).alias("near"))
    joined = own.join(nearest, "parent", "left")
    takes = F.col("license").isNull() & F.col("near").isNotNull()
    return joined.select(
        F.col("id").alias(id_column), F.col("path").alias(path_column), F.coalesce("license", "near.inherited").alias("license"),
        "cosine", F.when(F.col("license").isNotNull(), "file").when(takes, "folder").alias("source"),
        F.when(takes, F.col("near.folder")).alias("folder"))
