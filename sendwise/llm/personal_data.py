"""Personal data in texts: identifiers by their form, and the terms that give them away.

Emails, addresses, card and phone numbers have a form of their own.  Which other
terms point to one of them is learnt from the corpus: the information that a
term gives about an identifier is measured by how often they stand together,
against how often each occurs.  A term that discloses most of what there is to
know is generalised or removed too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sendwise.llm.common import documents, free_name, in_parts, saved

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSURE = 0.9
MIN_CONTEXTS = 3
WINDOW_TERMS = 10
COUNTED_TERMS = 500_000
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Numbers are sought from the first digit of a run on, so that a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile("[^0-9]+")
_TERM = re.compile("(?<![0-9A-Za-z\x80-\U0010ffff])[0-9A-Za-z\x80-\U0010ffff]+")
_TO_TERMS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
_SALTS = 16
_SPANS = "array<struct<kind:string,start:int,end:int>>"
_NEAR = "array<struct<entity:bigint,term:bigint,context:bigint,start:int,end:int,first:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        head = text[done:at]
        begin, domain = done + len(head.rstrip(_LOCAL)), _DOMAIN.match(text, at + 1)
        done = at + 1
        if begin < at and domain:
            done = domain.end()
            yield begin, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def find_identifiers(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and bare value of each email, IP address, card and phone number, by kind and place."""
    out = [("email", a, b, text[a:b].lower()) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            out.append(("ip", *m.span(), m[0]))
    for m in _CARD.finditer(text):
        if len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            out.append(("card", *m.span(), digits))
    for m in _PHONE.finditer(text):
        if 8 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 15:
            out.append(("phone", *m.span(), digits))
    return out


def _hash(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts).encode("utf-8", "replace")) - (1 << 63)


def _lower(term: str) -> str:
    """The term with A to Z in lower case."""
    return term.encode("utf-8", "replace").lower().decode()


def _terms_near(text: str, found: list[tuple[str, int, int, str]], window: int) -> tuple[list[int], list[dict]]:
    """The distinct identifiers of a text, and the terms up to ``window`` terms before and after each."""
    seen, near = set(), []
    begins = sorted(a for _, a, _, _ in found)
    # How far the identifiers reach that begin up to each of these places.
    reach = list(accumulate((b for _, _, b, _ in sorted(found, key=lambda f: f[1])), max))
    apart = lambda m: not (before := bisect_left(begins, m.end())) or reach[before - 1] <= m.start()
    for kind, start, end, value in found:
        entity = _hash(kind, value)
        seen.add(entity)
        before = list(_TERM.finditer(text, max(0, start - 20 * window), start))[-window:]
        around = list(filter(apart, [*before, *islice(_TERM.finditer(text, end, end + 20 * window), window)]))
        terms = [_lower(m[0]) for m in around]
        context = _hash(*terms)
        for m, term in zip(around, terms, strict=True):
            key = _hash(term)
            near.append({"entity": entity, "term": key, "context": context, "start": m.start(), "end": m.end(), "first": int((entity, key) not in seen)})
            seen.add((entity, key))
    return [e for e in seen if isinstance(e, int)], near


def _scanned(window: int):
    """A row for each text with what was found in it, and rows that count the texts of each term."""
    names = ["row", "doc_id", "spans", "entities", "near", "terms", "counts"]
    types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.int64())]
    types += [pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("context", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("first", pa.int32())]))]
    types += [pa.list_(pa.int64()), pa.list_(pa.int64())]

    def rows(columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def counted(texts: Counter) -> pa.RecordBatch:
        keys = [xxhash.xxh3_64_intdigest(t) - (1 << 63) for t in texts]
        return rows([[None], [None], [None], [None], [None], [keys], [list(texts.values())]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = Counter()
        for batch in batches:
            for part in in_parts(batch):
                keys, ids, out = part.column(0).to_pylist(), part.column(1).to_pylist(), []
                for text in part.column(2).to_pylist():
                    found = find_identifiers(text)
                    entities, near = _terms_near(text, found, window) if found else ([], [])
                    out.append(([{"kind": k, "start": a, "end": b} for k, a, b, _ in found], entities, near))
                    texts.update(set(text.encode("utf-8", "replace").translate(_TO_TERMS).lower().split()))
                    if len(texts) > COUNTED_TERMS:
                        yield counted(texts)
                        texts = Counter()
                yield rows([keys, ids, *zip(*out, strict=True), [None] * len(out), [None] * len(out)])
        if texts:
            yield counted(texts)

    return run


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    disclosure: float = DISCLOSURE,
    min_contexts: int = MIN_CONTEXTS,
    window: int = WINDOW_TERMS,
    row_col: str | None = None,
) -> DataFrame:
    """Find personal data in whole texts: ``row, doc_id, spans``, one row for each row of ``docs``.

    ``spans`` are structs ``kind, start, end`` in code points, by kind as in
    ``KINDS`` and then by place.  Identifiers are found by their form.  A
    term within ``window`` terms of an identifier is a span as well if it
    discloses it: if their pointwise mutual information over the documents is at
    least ``disclosure`` times the identifier's own information, and they meet in
    ``min_contexts`` different contexts or more, so that copies of a text don't count
    as evidence.

    Null texts are empty.  Ids may be null or repeat: ``row`` tells rows apart,
    by the integers of ``row_col`` where it is named.  Other columns are ignored.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    texts = docs.select(row.cast("bigint").alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"row bigint, doc_id bigint, spans {_SPANS}, entities array<bigint>, near {_NEAR}, terms array<bigint>, counts array<bigint>"
    scanned = saved(texts.mapInArrow(_scanned(window), schema), "personal-data")
    found = scanned.where("spans is not null")
    total = found.count()
    near = found.select("row", F.inline("near"))
    pairs = near.groupBy("entity", "term", "context").agg(F.sum("first").alias("both")).groupBy("entity", "term")
    pairs = saved(pairs.agg(F.sum("both").alias("both"), F.count("*").alias("contexts")).where(F.col("contexts") >= min_contexts), "pairs")
    with_entity = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    with_term = scanned.where("terms is not null").select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("n"))))
    with_term = with_term.join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n_term"))
    shared = F.log(F.lit(float(total)) * F.col("both") / (F.col("n_entity") * F.col("n_term")))
    own = F.log(F.lit(float(total)) / F.col("n_entity"))
    disclosing = pairs.join(with_entity, "entity").join(with_term, "term").where((own > 0) & (shared >= disclosure * own)).select("entity", "term")
    # One identifier may stand in a third of the texts, so its terms are looked up in several places.
    salted = saved(disclosing, "disclosing").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    terms = near.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(_SALTS)).cast("int")).join(salted, ["entity", "term", "salt"])
    terms = terms.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(F.lit(KINDS[-1]).alias("kind"), "start", "end"))).alias("more"))
    spans = F.concat("spans", F.coalesce(F.col("more").cast(_SPANS), F.array().cast(_SPANS)))
    return found.select("row", "doc_id", "spans").join(terms, "row", "left").select("row", "doc_id", spans.alias("spans"))


def _general(term: str) -> str:
    """What a disclosing term is generalised to: numbers and names to their class; others are removed."""
    if any(map(str.isdigit, term)):
        return "<number>"
    return "<name>" if term[:1].isupper() else ""


@F.pandas_udf(StringType())
def replace_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with each identifier replaced by its kind and each disclosing term by a more general one."""

    def one(text: str | None, found: np.ndarray | None) -> str | None:
        if text is None or found is None:
            return text
        out, at = [], 0
        for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                out += [text[at : s["start"]], _general(text[s["start"] : s["end"]]) if s["kind"] == KINDS[-1] else f"<{s['kind']}>"]
            at = max(at, s["end"])
        return "".join([*out, text[at:]])

    return pd.Series([one(t, s) for t, s in zip(texts, spans, strict=True)])


def without_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """All rows with personal data in ``text`` replaced; takes the settings of ``find_personal_data``."""
    key, places = free_name(docs, "row"), free_name(docs, "spans")
    keyed = saved(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    found = find_personal_data(keyed, row_col=key, **settings).where(F.size("spans") > 0)
    found = found.select(F.col("row").alias(key), F.col("spans").alias(places))
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(replace_spans("text", places))
    return keyed.join(found, key, "left").withColumn("text", text).select(docs.columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def said(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return find_personal_data(documents(spark, tables_dir)).select(
        "doc_id", *map(count, KINDS[:-1]), F.sha2(said(base), 256).alias("base_sha256"), said(F.col("spans")).alias("spans"), count(KINDS[-1])
    )
