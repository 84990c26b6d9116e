"""Licence notices against a plain search over all passages.  All texts are made up for the tests."""

from __future__ import annotations

import re

import pytest

from sendwise.llm.licenses import NOTICES, TEXT_FOLDER, find_licenses, known_templates

TEXTS = [
    None,
    "",
    "license",
    "Released under the MIT License.",
    "// see below * Licensed under the Apache\n * License, Version 2.0 (the terms); you may not use it",
    "This work is licensed under the GNU General Public License, version 2. Thanks.",
    "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.",
    "under the mit license under the mit license, released under the MIT license",
    "We were licensed under the old rules and released under the new ones.",
    "é word " * 30000 + "licensed under cc by 4.0",
]


def expected(text, min_dice=0.8):
    def pairs(t):
        words = re.findall(r"[^\W_]+", t.lower())
        return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]

    own, found = pairs(text or ""), {}
    for at in range(len(own)):
        fits = []
        for name, notice in NOTICES.items():
            of = set(pairs(notice))
            for n in range(1, 20):
                part = set(own[at : at + n])
                if own[at] in of and at + n <= len(own) and len(of) * 2 / 3 <= n <= len(of) * 1.5:
                    fits.append((2 * len(part & of) / (len(part) + len(of)), name, n))
        if fits and max(fits)[0] >= min_dice:
            dice, name, n = max(fits)
            found[name] = min(found.get(name, (0, 0, 0)), (-dice, at, n + 1))
    return {name: (-dice, at, n) for name, (dice, at, n) in found.items()}


def test_notices_equal_a_plain_search(spark):
    rows = [(i, text, "x", 0) for i, text in enumerate([*TEXTS, TEXTS[3]])]
    found = {}
    for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, license string, word int"), [*NOTICES.items()]).collect():
        found.setdefault(r.doc_id, {})[r.license] = (r.dice, r.word, r.n_words)
    for i, text, *_ in rows:
        want = expected(text)
        assert found.get(i, {}).keys() == want.keys()
        for name, place in want.items():
            assert found[i][name] == pytest.approx(place)
    assert [*found[4]] == ["Apache-2.0"] and [*found[5]] == ["GPL-2.0"] and 8 not in found


def test_no_documents_and_no_templates(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id bigint, text string")
    assert find_licenses(docs.limit(0)).count() == find_licenses(docs, {}).count() == 0


def closest(text, template):
    """The best passage of all starts and ends, with the longest of equal ones from the first start."""
    pairs = [[*zip(w, w[1:], strict=False)] for t in (text, template) for w in [re.findall(r"[^\W_]+", t.lower())]]
    own, of, best = pairs[0], {*pairs[1]}, (0, 0, 0)
    for at in range(len(own)):
        part, same = set(), 0
        for end in range(at, len(own)):
            same += own[end] in of and own[end] not in part
            part.add(own[end])
            best = min(best, (-2 * same / (len(part) + len(of)), at, -end - 2 + at))
    return -best[0], best[1], -best[2]


def test_full_texts_and_file_headers(spark):
    texts = {p.parent.name: p.read_text() for p in TEXT_FOLDER.glob("*/text.txt")}
    headers = {p.parent.name: p.read_text() for p in TEXT_FOLDER.glob("*/header.txt")}
    prose = "The rest of the text is about the use of the software in the garden. " * 40
    edited = texts["BSD-3-Clause"].replace("copyright holder", "Example Garden Society").replace("binary", "some other")
    cases = [(name, text) for kind in (texts, headers) for name, text in kind.items()]
    cases += [("MIT", f"{prose} Copyright 2020 A. Person {texts['MIT']} {prose}"), ("BSD-3-Clause", f"{prose} {edited} {prose}")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id bigint, text string")
    found = {}
    for r in find_licenses(docs).collect():
        found.setdefault(r.doc_id, {})[r.license] = (r.dice, r.word, r.n_words)
    for i, (name, text) in enumerate(cases):
        assert [*found[i]] == [name]
        if i >= len(cases) - 2:
            assert found[i][name] == pytest.approx(closest(text, texts[name]))
        else:
            assert found[i][name][0] == 1
    assert {name for name, _ in known_templates()} >= {*texts, *headers}


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, NOTICES["MIT"]), (None, NOTICES["Apache-2.0"])], "doc_id bigint, text string")
    assert {(r.doc_id, r.license) for r in find_licenses(docs).collect()} == {(None, "MIT"), (None, "Apache-2.0")}
