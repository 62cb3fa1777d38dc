"""URL rules against a search through all of them, and licences of files made up here."""

from __future__ import annotations

import random
from math import isclose, log, sqrt

import pytest
from pyspark.sql import functions as F

from storeflow.llm import licenses, url_rules

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
         ("block", "a.example.net", "/en/x"), ("allow", "example.com", "/d"), ("block", "com", "")]


def plain_verdict(url: str | None):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_longest_rule_decides(spark, monkeypatch):
    rng = random.Random(1)
    hosts = ["a.example.net", "Example.NET", "example.com", "www.example.com", "b.org", "net", "notexample.net", "x..net", "", "é.org"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/x1', '/de/', '/d', '/fr/y', '/EN/'])}{rng.choice(['', '?q=/en/', '#t://u'])}"
            for _ in range(400)] + [None, "", "no scheme", "://", "http://a.net\n/x", "x://y.com://z", "http://" + "a." * 300 + "net/" + "p" * 5000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for range_rows in (100_000, 30):  # also with the keys cut into many ranges
        monkeypatch.setattr(url_rules, "RANGE_ROWS", range_rows)
        found = {r["page_id"]: r for r in url_rules.judged_urls(pages, RULES).collect()}
        assert len(found) == len(urls)
        for i, url in enumerate(urls):
            assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == plain_verdict(url), url
    assert url_rules.judged_urls(pages.limit(0), RULES).count() == 0


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [
        (1, "lib/LICENSE", "Released under the MIT License."),
        (2, "lib/a/code.py", "import os\n" * 50),
        (3, "lib/b/COPYING", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
                             "General Public License as published by\nthe Free Software Foundation, either version 3 of the License, "
                             "or\n(at your option) any later version."),
        (4, "lib/b/c/d/code.py", None), (5, "lib/b/own.py", "# Licensed under the Apache License, Version 2.0.\nx = 1"),
        (6, "other/code.py", "a text about a licence and the version of a work"), (7, None, "x"), (8, "top.py", ""),
        (9, "mixed/LICENSE", "Released under the MIT License."), (10, "mixed/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        (11, "mixed/x.py", "y"), (2, "lib/a/code.py", "import os\n" * 50),
    ]
    table = spark.createDataFrame([(*f, "x") for f in files], "file_id long, path string, text string, license string")
    rows = licenses.licensed_files(table).collect()
    assert len(rows) == len(files)
    found = {r["file_id"]: (r["license"], r["source"], r["folder"]) for r in rows}
    assert found == {
        1: ("MIT", "file", None), 2: ("MIT", "folder", "lib"), 3: ("GPL-3.0", "file", None), 4: ("GPL-3.0", "folder", "lib/b"),
        5: ("Apache-2.0", "file", None), 6: (None, None, None), 7: (None, None, None), 8: (None, None, None),
        9: ("MIT", "file", None), 10: ("CC-BY-NC-4.0", "file", None), 11: (None, None, None)}
    everyone = licenses.licensed_files(table.where("file_id in (4, 5)"), speaks=F.lit(True)).collect()
    assert [(r["license"], r["folder"]) for r in sorted(everyone, key=lambda r: r["file_id"])] == [("Apache-2.0", "lib/b"), ("Apache-2.0", None)]
    assert licenses.licensed_files(table.limit(0)).count() == 0


def test_close_licences_are_told_apart():
    known = licenses.Notices(licenses.NOTICES, 100, {})
    header = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
              "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.")
    texts = {
        "GPL-2.0": header.format("General Public License", "2"), "GPL-3.0": header.format("General Public License", "3"),
        "LGPL-2.1": header.format("Lesser General Public License", "2.1"), "LGPL-3.0": header.format("Lesser General Public License", "3"),
        "AGPL-3.0": header.format("Affero General Public License", "3"), "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
        "CC-BY-NC-SA-3.0": "Licensed under CC BY-NC-SA 3.0.", "CC-BY-4.0": "Licensed under CC BY 4.0.", "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "\n\n3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote products.",
    }
    assert {name: known.best(text, 0.75)[0] for name, text in texts.items()} == {name: name for name in texts}
    assert {name for name, text in licenses.NOTICES if known.best(text, 0.75)[0] != name} == set()


@pytest.mark.parametrize("text,license", [
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
     "provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy", "Unlicense"),
    ("CC0 1.0 Universal", "CC0-1.0"),
    ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is "
     "available at\nhttp://www.eclipse.org/legal/epl-2.0.", "EPL-2.0"),
    ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("# SPDX-License-Identifier: GPL-2.0-or-later\nimport x", "GPL-2.0"),
    ("SPDX-License-Identifier: Other-9", None), ("GPL-2.0 is spoken of here", None),
    ("           GNU LESSER GENERAL PUBLIC LICENSE\n            Version 3, 29 June 2007\n\n Copyright", "LGPL-3.0"),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0")])
def test_common_notices(text, license):
    assert licenses.Notices(licenses.NOTICES, 1000, {}).best(text, 0.75)[0] == license


def test_cosines_equal_a_plain_search():
    """Every notice shortened by some words, against all others one by one."""
    holding = {"the": 90, "license": 40, "software": 7}
    known, rare = licenses.Notices(licenses.NOTICES, 100, holding), log(101) + 1
    weight = lambda term: log(101 / (1 + holding.get(term, 0))) + 1 if term in known.weight else rare

    def cosine(a, b):
        a, b = (licenses.terms_of(t) for t in (a, b))
        size = lambda c: sqrt(sum((n * weight(t)) ** 2 for t, n in c.items()))
        return sum(n * b[t] * weight(t) ** 2 for t, n in a.items()) / size(a) / size(b)

    for _, text in licenses.NOTICES[::5]:
        asked = " ".join(word for i, word in enumerate(text.split()) if i % 6 != 4) + " zebra"
        same = [(cosine(asked, other), name) for name, other in licenses.NOTICES if licenses.telling(asked) == licenses.telling(other)]
        best = max((c for c, _ in same), default=0.0)
        found = known.best(asked, 0.75)
        assert isclose(found[1], best if best >= 0.75 else 0.0, abs_tol=1e-9), asked
