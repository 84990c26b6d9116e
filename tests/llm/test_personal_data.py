"""Personal data against plain patterns and counts; all people, numbers and addresses are made up for the tests."""

from __future__ import annotations

import math
import random
import re

from sendwise.llm.common import documents
from sendwise.llm.personal_data import document_personal_data, find_identifiers, find_personal_data, without_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) for i, d in enumerate(reversed(digits)) for c in str(int(d) * (1 + i % 2))) % 10 == 0


def plain_identifiers(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                out.append((kind, *m.span()))
    return out


def test_identifiers_in_random_characters():
    draw = random.Random(3)
    parts = ["4111111111111111", "4111 1111 1111 1111", "+1 (555) 010-9999", "a.b@c.de", "10.0.0.255", "1.2.3.256", "001", " ", "-", ".", "@", "+", "9", "x", "é", "٣", "(", "00"]
    found = 0
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        got = [f[:3] for f in find_identifiers(text)]
        assert got == plain_identifiers(text), text
        found += len(got)
    assert found > 3000
    for hard in ("a" * 10**6, "1" * 10**6, "1." * 10**6, "a@" * 10**6, "+1 " * 10**6, "1 " * 10**6):
        find_identifiers(hard)


def test_documents(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        texts = {r.doc_id: r.text or "" for r in documents(spark, folder).collect()}
        rows = document_personal_data(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in documents(spark, folder).collect())
        for r in rows:
            if len([x for x in rows if x.doc_id == r.doc_id]) == 1:
                plain = [f"{k}:{a}:{b}" for k, a, b in plain_identifiers(texts[r.doc_id])]
                assert [s for s in r.spans.split(",") if s and not s.startswith("term")] == plain


def test_terms_that_disclose_an_address(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    some = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = [f"{some(4)} Quillon {some(2)} quill@mail.test {some(3)}" for _ in range(6)]
    texts += [f"{some(12)}." for _ in range(300)]
    texts += ["Fixed words of one text, info@mail.test, that was copied"] * 20
    texts += [None, ""]
    docs = spark.createDataFrame([(i % 300, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, row string")
    found = find_personal_data(docs).collect()
    assert len(found) == len(texts)
    terms = [s for r in found for s in r.spans if s.kind == "term"]
    assert len(terms) == 6
    # "Quillon" stands in 6 of 328 texts, always beside the address, which tells all there is to know.
    total, both, entity, term = 328, 6, 6, 6
    assert math.log(total * both / (entity * term)) >= 0.9 * math.log(total / entity)
    clean = without_personal_data(docs)
    said = [r.text for r in clean.collect()]
    assert clean.columns == docs.columns and None in said and "" in said
    assert sum("<name>" in (t or "") and "<email>" in t for t in said) == 6
    assert said.count("Fixed words of one text, <email>, that was copied") == 20


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
