"""Phrase counts and collocations against a plain Python version; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from sendwise.llm import phrases
from sendwise.llm.common import documents


def plain_collocations(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        totals[lang] += 0
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    covered = set()
    for (lang, words), longer in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, words[i : i + size])
                if 100 * longer >= 100 * frequent[inner]:
                    covered.add(inner)
    scored = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in scored.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most])
    }


def ranked(found, most):
    by_lang = {}
    for r in found.collect():
        by_lang.setdefault(r.lang, []).append(r)
    return {
        (lang, i + 1, r.phrase, r.a, r.l, r.r, r.n, r.score)
        for lang, rows in by_lang.items()
        for i, r in enumerate(sorted(rows, key=lambda r: (-r.score, -r.a, r.phrase.encode()))[:most])
    }


def test_odd_texts_in_many_shards(spark, monkeypatch):
    draw = random.Random(5)
    word = lambda: draw.choice(["New", "york", "city", "É", "é", "of", "the", "x\x1cy", "b", "c", "d,", "e.", "\t", "f\n"])
    rows = [(draw.choice(["en", "de", None]), " ".join(word() for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("fr", "..,"), ("en", "one two three four five six " * 3000), *[("de", "New York City of the")] * 40]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, n string, size int").repartition(5)
    found = phrases.collocations(*phrases.count_phrases(docs, min_count=12, map_bits=12))
    assert ranked(found, 10**6) == plain_collocations(rows, 12, 10**6)


def test_documents(spark, mid_dir):
    rows = [(r.lang, r.text) for r in documents(spark, mid_dir).collect()]
    got = phrases.document_phrases(spark, mid_dir).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, 100, 2000) and got


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    found, languages = phrases.count_phrases(docs)
    assert found.count() == languages.count() == phrases.collocations(found, languages).count() == 0
