"""Licence scans against the Dice coefficient of every stretch."""

from collections import Counter

import numpy as np

from biograph.llm.license_texts import LICENSE_TEXTS
from biograph.llm.licenses import LicenseMatcher, bigrams, find_licenses


def dice(a, b):
    """Of stretch ``a``, which the end of its text may have cut, and template ``b``."""
    return 2 * (Counter(a) & Counter(b)).total() / (2 * len(b))


def test_matches_reach_the_best_stretch():
    rng = np.random.default_rng(6)
    words = list("abcdefgh")
    template = "a b c d e f g h a c"
    matcher = LicenseMatcher({"X": (template,)}, 0.6)
    want = bigrams(template)
    seen = 0
    for _ in range(400):
        text = " ".join(rng.choice(words, int(rng.integers(0, 40))))
        if rng.random() < 0.5:  # an altered copy of the template inside
            text += " a b c d x f g h a c " + text[:10]
        pairs = bigrams(text)
        best = max((dice(pairs[i:i + len(want)], want) for i in range(len(pairs))
                    if pairs[i] in want), default=0)
        got = matcher.find(text)
        seen += bool(got)
        assert bool(got) == (best >= 0.6)
        if got:
            assert abs(max(m[1] for m in got) - best) < 1e-12
            for _, score, first, last in got:
                assert abs(score - dice(pairs[first:last], want)) < 1e-12
    assert 50 < seen < 400


def test_every_template_is_found_in_a_long_text(spark):
    filler = "nothing to see in these words " * 3000
    rows = [(name, f"{filler}\n{t.upper()}\n{filler}") for name, some in LICENSE_TEXTS.items()
            for t in some]
    df = spark.createDataFrame(
        [*rows, ("none", filler), ("null", None), ("empty", ""), ("one", "License")],
        "doc_id string, text string")
    got = find_licenses(df).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((n, n) for n, _ in rows)
    assert all(r.dice > 0.99 for r in got)
    assert find_licenses(df.limit(0)).count() == 0


def test_related_licences_get_their_own_names():
    matcher = LicenseMatcher(LICENSE_TEXTS, 0.8)
    conditions = LICENSE_TEXTS["BSD-2-Clause"][-1]
    library = """This library is free software; you can redistribute it and/or modify it under the
        terms of the GNU {} General Public License as published by the Free Software Foundation;
        either version {} of the License, or (at your option) any later version."""
    texts = {
        "BSD-2-Clause": f"{conditions} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
        "BSD-3-Clause": f"""{conditions} * Neither the name of Some Company Inc. nor the names of its
            contributors may be used to endorse or promote products derived from this software
            without specific prior written permission. THIS SOFTWARE IS PROVIDED""",
        "LGPL-2.1": library.format("Lesser", "2.1"),
        "LGPL-3.0": library.format("Lesser", "3"),
        "AGPL-3.0": library.format("Affero", "3"),
        "GPL-2.0": library.format("", "2"),
        "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
        "CC-BY-3.0": "Text: licensed under CC BY 3.0, see below",
        "EPL-2.0": "It is licensed under the Eclipse Public License 2.0.",
    }
    assert {name: [m[0] for m in matcher.find(f"Some words before. {text} And some after.")]
            for name, text in texts.items()} == {name: [name] for name in texts}


def test_notices_get_the_same_name_anywhere():
    matcher = LicenseMatcher(LICENSE_TEXTS, 0.8)
    notices = {
        "Licensed under the GNU General Public License v2": "GPL-2.0",
        "Licensed under the GNU General Public License": "GPL",
        "Licensed under the Artistic License": "Artistic",
        "Licensed under the Apache License": "Apache",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""": "GPL",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, in any version you like""": "GPL",
    }
    for notice, name in notices.items():
        for text in (notice, f"{notice}. Some more words follow here.", f"Words before. {notice}",
                     f"Words before. {notice}. Some more words follow here."):
            assert [m[0] for m in matcher.find(text)] == [name], text
