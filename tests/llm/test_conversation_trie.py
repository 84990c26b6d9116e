"""The conversation trie against a plain Python version; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sendwise.llm.conversation_trie import numbered_turns, prefix_trie


def plain_trie(conversations):
    """Nodes by prefix from ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for prefix, convs in members.items():
        d = len(prefix)
        below = [p for p in members if p[:d] == prefix]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == d)))
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == d + 1 for p in below)
        out.add((min(convs), d, parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shards", [1, 7])
def test_branching_conversations(spark, shards):
    draw = random.Random(shards)
    made = {i: [(draw.choice("ua"), draw.choice(["", "hi", "one two", "é  x"])) for _ in range(draw.randrange(6))] for i in range(150)}
    made |= {200 + i: [("u", "the same start")] * 2 for i in range(80)}
    made |= {300 + i: [("u", "hi")] * (15 + i) for i in range(4)}
    made[500] = [("u", "long")] * 70
    rows = [(c, n or None, r or None, t or None, "x") for c, turns in made.items() for n, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = numbered_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, words string"))
    conversations = spark.createDataFrame([(c,) for c in made], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = [tuple(r) for r in prefix_trie(turns, conversations).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got)) and set(got) == plain_trie(made)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie(numbered_turns(turns)).count() == 0
