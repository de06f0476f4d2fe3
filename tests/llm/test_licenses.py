"""License templates against regular expressions over words."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import license_texts
from carelake.llm.licenses import NOTICES, PHRASES, Template, find_licenses, matches
from carelake.llm.words import PUNCTUATION_BREAKS, hashed_words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
MARKED = (Template("x", "a <<optional>> b <<optional>> c <<end>> <<end>> <<any 2>> d"), Template("y", "b c"))
AS_EXPRESSION = {0: re.compile(r"a (b (c )?)?(\S+ ){0,2}d "), 1: re.compile("b c ")}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abcdz"), max_size=12), min_size=1, max_size=4))
def test_markup_matches_expressions(texts):
    words, counts = hashed_words([" ".join(t).encode() for t in texts], PUNCTUATION_BREAKS)
    expected = set()
    for number, text in enumerate(texts):
        for start in range(len(text)):
            for template, pattern in AS_EXPRESSION.items():
                ends = [n for n in range(1, len(text) - start + 1) if pattern.fullmatch(" ".join(text[start : start + n]) + " ")]
                if ends:
                    expected.add((number, template, start, max(ends)))
    assert {tuple(row) for row in matches(words, counts, MARKED).tolist()} == expected


def filled_in(template: str) -> str:
    """A license as somebody would publish it, with all optional wording and a made-up name."""
    return re.sub("<<any 12>>", "Example Foundation and its contributors", re.sub("<<optional>>|<<end>>", "", template))


MIT_AS_PUBLISHED = """
# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
# documentation files (the "Software"), to deal in the Software without restriction, including without limitation
# the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
# to permit persons to whom the Software is furnished to do so, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies or substantial portions of
# the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
# THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
# AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
# TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
# SOFTWARE.
"""

#: The licenses' own wording, in the order of the notices that must find it.
WORDINGS = [
    ("mit", "This project is released under the terms of the MIT License."),
    ("mit", MIT_AS_PUBLISHED),
    (
        "apache-2.0",
        """# Licensed under the Apache License, Version 2.0 (the "License");
        # you may not use this file except in compliance with the License.""",
    ),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3."),
    ("gpl-2.0", "Licensed under the terms of the GNU General Public License version 2 or, at your option, any later version."),
    (
        "gpl-3.0",
        """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    (
        "gpl-2.0",
        """ * This program is free software; you can redistribute it and/or modify
         * it under the terms of the GNU General Public License as published by
         * the Free Software Foundation; either version 2 of the License, or
         * (at your option) any later version.""",
    ),
    ("cc-by-nc-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-4.0", "This work is licensed under CC BY 4.0."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("bsd-2-clause", filled_in(license_texts.BSD_2_CLAUSE)),
    ("bsd-3-clause", filled_in(license_texts.BSD_3_CLAUSE)),
    ("isc", filled_in(license_texts.ISC)),
    ("lgpl-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    (
        "lgpl-2.1",
        """This library is free software; you can redistribute it and/or
        modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version.""",
    ),
    ("copyright", "Copyright (c) 2020, The Authors. All rights reserved."),
]


def test_notices_find_the_licenses_own_wording():
    assert [label for label, _ in WORDINGS] == [n.label for n in NOTICES]
    words, counts = hashed_words([text.encode() for _, text in WORDINGS], PUNCTUATION_BREAKS)
    found = {(text, notice) for text, notice, _, _ in matches(words, counts, NOTICES).tolist()}
    assert found == {(i, i) for i in range(len(WORDINGS))}


def test_added_conditions_and_other_versions_are_other_licenses(spark):
    texts = [
        MIT_AS_PUBLISHED,
        MIT_AS_PUBLISHED.replace('# THE SOFTWARE IS PROVIDED "AS IS"', '# The Software shall be used for Good, not Evil.\n# THE SOFTWARE IS PROVIDED "AS IS"'),
        "Licensed under the GNU General Public License, version 2.1 or later.",
        "Licensed under the GNU General Public License, version 2 or later.",
        filled_in(license_texts.BSD_3_CLAUSE),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {m.label for m in r.licenses if not m.phrase} for r in find_licenses(docs, ["doc_id"]).collect()}
    assert found == {0: {"mit"}, 1: set(), 2: {"lgpl-2.1"}, 3: {"gpl-2.0"}, 4: {"bsd-3-clause"}}


def test_phrases_in_odd_texts(spark):
    texts = [
        None,
        "",
        " ... ",
        "ALL Rights\nreserved. CC-BY cc by é",
        "allrights reserved",
        "word " * 200_000 + "(general public-license)",
        "Released under the MIT License. Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.",
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts[3:4])], "doc_id long, text string, licenses string")
    rows = {r.doc_id: r for r in find_licenses(docs, ["doc_id"]).collect()}
    lowered = {i: WORD.findall((t or "").lower()) for i, t in enumerate(texts)}
    for i, words in lowered.items():
        assert rows[i].n_words == len(words)
        places = [
            (p.label, at)
            for p in PHRASES
            for at in range(len(words))
            if words[at : at + len(p.text.split())] == p.text.split()
        ]
        assert sorted((m.label, m.start) for m in rows[i].licenses if m.phrase) == sorted(places)
    assert {m.label for m in rows[6].licenses} == {"mit", "cc-by", "cc-by-nc-4.0", "apache-2.0"}
    assert rows[7].licenses == rows[3].licenses
    assert find_licenses(docs.where("false"), ["doc_id"]).count() == 0
