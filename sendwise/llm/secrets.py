"""Secrets in texts, told apart from examples by how many owners use them.

Everything here is column expressions.  Spark's pattern functions return what
matched but not where, so positions are summed up from the matches and the text
between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.llm.common import documents, saved

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LONE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}"
KINDS = ("assign", "access", "hex", "lone")
EXAMPLE_OWNERS = 3
_SPAN = "struct<start:int,kind_no:int,end:int,kind:string,value:string>"


def _spans(text: Column, kind: str, pattern: str, value_group: int, keep) -> Column:
    """The places of a pattern in a text, in code points, of which ``keep`` accepts the value."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    steps = F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")
        ).cast(_SPAN)
        found = F.when(x["match"].isNotNull() & keep(x["value"]), F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(F.size(matches) > 0, F.aggregate(steps, start, step, lambda x: x["found"])).otherwise(start["found"])


def _mixed_letters(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")


def find_candidates(text: Column) -> tuple[Column, Column]:
    """Spans that are secrets by their form, and spans that may be: long lone strings of digits and letters in both cases."""
    text = F.coalesce(text, F.lit(""))
    accept = lambda value: F.lit(True)
    sure = F.concat(
        _spans(text, "assign", ASSIGN, 2, lambda v: F.length(v) >= 8),
        _spans(text, "access", ACCESS, 0, accept),
        _spans(text, "hex", HEX, 0, accept),
    )
    return F.sort_array(sure), _spans(text, "lone", LONE, 0, _mixed_letters)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "source",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Find secrets in whole texts: ``doc_id, base, spans``.

    ``base`` holds the spans that are secrets by their form.  ``spans`` adds
    lone strings that look like credentials and that fewer than
    ``example_owners`` owners, each in as few repositories, use across the
    corpus: what many have copied is an example.  Spans are structs with
    ``start`` and ``end`` in code points, ``kind`` and ``widely_copied``.

    Null texts count as empty; a null owner is an owner.  Every row has a result
    of its own, also if its id is null or repeats.
    """
    sure, maybe = find_candidates(F.col(text_col))
    scanned = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        sure.alias("sure"),
        maybe.alias("maybe"),
    )
    apart = F.filter("maybe", lambda m: ~F.exists("sure", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    hashed = F.transform(
        F.concat("sure", apart),
        lambda s: F.struct(s["start"], s["kind_no"], s["end"], s["kind"], F.sha2(s["value"], 256).alias("secret")),
    )
    scanned = scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository", hashed.alias("found"))
    scanned = saved(scanned, "candidates")
    each = scanned.select("row", "owner", "repository", F.inline("found"))
    used = each.select("secret", "owner", "repository").distinct()
    used = used.groupBy("secret").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    copied = (F.col("owners") >= example_owners) | (F.col("repositories") >= example_owners)
    judged = each.join(saved(used.select("secret", copied.alias("widely_copied")), "secrets"), "secret")
    judged = judged.where((F.col("kind") != "lone") | ~F.col("widely_copied"))
    spans = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind_no", "end", "kind", "widely_copied"))).alias("spans")
    )
    empty = F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string,widely_copied:boolean>>")
    found = scanned.select("row", "doc_id").join(spans, "row", "left").withColumn("spans", F.coalesce("spans", empty))
    return found.select("doc_id", F.filter("spans", lambda s: s["kind"] != "lone").alias("base"), "spans")


def mask_spans(text: Column, spans: Column, mask: str = "<secret>") -> Column:
    """The text with every run of overlapping spans replaced by ``mask``; spans are sorted by start."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        new = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(spans, begin, step, rest)


def without_secrets(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """All documents with their secrets masked and ``n_chars`` counted anew; ``id_col`` must be unique and not null."""
    spans = find_secrets(docs, id_col).where(F.size("spans") > 0).select(F.col("doc_id").alias(id_col), "spans")
    return (
        docs.join(spans, id_col, "left")
        .withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(mask_spans(F.col("text"), F.col("spans"))))
        .withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text")))
        .select(docs.columns)
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_secrets(documents(spark, tables_dir)).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(said("base"), 256).alias("base_sha256"),
        said("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["widely_copied"])).alias("n_owner_specific"),
    )
