"""Exact order statistics of large tables, by narrowing value ranges instead of sorting."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1024


def values_at_ranks(
    values: DataFrame, ranks: Callable[[int], Iterable[int]], buckets: int = BUCKETS
) -> dict[Hashable, tuple[int, dict[int, float]]]:
    """The k-th smallest values of each ``key`` in rows ``key, value``, exactly.

    ``ranks`` says for a number of rows which places are wanted, from 1.
    Returns the number of rows and the value at each wanted place, by key.
    Nulls, NaN and infinite values are left out; integers are exact up to 2**53.

    Each pass counts rows in equal parts of the ranges that hold a wanted place
    and goes on with the part that has it, until that part is a single value.
    No task keeps values, however many are distinct; the driver gets at most
    ``buckets`` rows for each wanted place, so keys should be few.
    """
    values = values.select("key", F.col("value").cast("double").alias("value"))
    # Comparisons are false for null; NaN counts as greater than all numbers.
    values = values.where((F.col("value") > F.lit(float("-inf"))) & (F.col("value") < F.lit(float("inf")))).persist()
    whole = values.groupBy("key").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    found = {r["key"]: (r["n"], {}) for r in whole}
    # For each range the wanted places with their rank inside it.
    ranges = {(r["key"], r["low"], r["high"]): [(k, k) for k in dict.fromkeys(ranks(r["n"]))] for r in whole}
    schema = T.StructType([values.schema["key"], T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType())])
    # Halves, as the distance of two large numbers may be infinite.
    above, width = F.col("value") / 2 - F.col("low") / 2, F.col("high") / 2 - F.col("low") / 2
    part = F.least(F.floor(above / width * buckets), F.lit(buckets - 1))
    while True:
        for (key, low, high), places in ranges.items():
            if low == high:
                found[key][1].update((place, low) for place, _ in places)
        ranges = {r: places for r, places in ranges.items() if r[1] < r[2] and places}
        if not ranges:
            values.unpersist()
            return found
        wanted = F.broadcast(values.sparkSession.createDataFrame(list(ranges), schema))
        inside = values.join(wanted, "key").where("value between low and high").groupBy("key", "low", "high", part.alias("part"))
        narrower: dict[tuple, list[tuple[int, int]]] = {}
        before: dict[tuple, int] = {}
        parts = inside.agg(F.count("*").alias("n"), F.min("value").alias("first"), F.max("value").alias("last")).collect()
        for r in sorted(parts, key=lambda r: r["part"]):
            outer = r["key"], r["low"], r["high"]
            done = before.get(outer, 0)
            held = [(place, rank - done) for place, rank in ranges[outer] if done < rank <= done + r["n"]]
            narrower.setdefault((r["key"], r["first"], r["last"]), []).extend(held)
            before[outer] = done + r["n"]
        ranges = narrower
