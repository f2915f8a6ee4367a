"""Table profiles: numeric summaries, categorical summaries, value counts and samples.

Exact quartiles and exact samples need no sorted copy of a table. Both narrow down where a
rank lies: one pass counts rows by bins of the value range (or of a hash), the next one
splits only the bins that hold a wanted rank, until a bin holds a single value (or few
rows). Only counts are shuffled, and what reaches the driver is bounded by the number of
bins, whatever the table's size. These profiles run their passes when they are called.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

QUARTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))
BINS = 1024  # of each value range that holds a wanted rank
DRAW_BITS = 16  # of a row's hash that one pass over a sample's rows tells apart
FEW_ROWS = 100_000  # that may share the last hash prefix of a sample


def _column_names(df: DataFrame, columns) -> DataFrame:
    """A one-column table of the profiled column names (bounded by the schema)."""
    schema = StructType([StructField("column_name", StringType(), False)])
    return df.sparkSession.createDataFrame([(c,) for c in columns], schema)


def _long_values(df: DataFrame, columns, dtype: str) -> DataFrame:
    """Non-NULL values of ``columns`` as (column_name, value) rows of type ``dtype``."""
    cast = df.select(*[F.col(c).cast(dtype).alias(c) for c in columns])
    return (cast.unpivot([], list(columns), "column_name", "value")
            .where(F.col("value").isNotNull()))


def _bin(value: Column, low: float, high: float) -> Column:
    """The bin of ``value`` between two bounds; the widest ranges are halved, or they would overflow."""
    scale = 1.0 if math.isfinite(high - low) else 0.5
    share = (value * scale - low * scale) / F.lit(high * scale - low * scale)
    return F.least(F.floor(share * BINS), F.lit(BINS - 1)).cast("int")


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def values_at_ranks(df: DataFrame, ranges: dict[str, tuple[float, float]], ranks: dict[str, set[int]]) -> dict[tuple[str, int], float]:
    """The finite values at the given ranks (from 0) of each column, exactly.

    ``ranges`` has the least and greatest finite value of each column. Each pass reads the
    table once for all columns and leaves ranges at most 1/``BINS`` as wide, which end at
    values that occur; ranges of one value are done.
    """
    found: dict[tuple[str, int], float] = {}
    # (column, low, high, rows below, ranks); ranges of a column don't overlap
    open_ = [(c, *ranges[c], 0, ranks[c]) for c in ranks if ranks[c]]
    while True:
        found.update({(c, r): low for c, low, high, _, own in open_ if low == high for r in own})
        open_ = [x for x in open_ if x[1] < x[2]]
        if not open_:
            return found
        cells = []
        for c in dict.fromkeys(x[0] for x in open_):
            value, cell = F.col(f"`{c}`").cast("double"), F.lit(None).cast("int")
            for i, (name, low, high, _, _) in enumerate(open_):
                if name == c:
                    cell = F.when(value.between(low, high), _bin(value, low, high) + i * BINS).otherwise(cell)
            cells.append(F.struct(cell.alias("cell"), value.alias("value")))
        counted = (df.select(F.inline(F.array(*cells))).where(F.col("cell").isNotNull()).groupBy("cell")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("value").alias("low"), F.max("value").alias("high")))
        narrowed, last = [], None
        for cell, rows, low, high in sorted(map(tuple, counted.collect())):  # at most BINS for each range
            c, _, _, before, own = open_[cell // BINS]
            below = before if last != cell // BINS else below
            last = cell // BINS
            inside = {r for r in own if below <= r < below + rows}
            if inside:
                narrowed.append((c, low, high, below, inside))
            below += rows
        open_ = narrowed


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per numeric column, as doubles.

    Quartiles interpolate linearly at position p * (count - 1) of the ascending values,
    where NaN comes last. A column without values gets count 0 and NULL statistics.
    """
    columns = list(columns)
    stats = []
    for c in columns:
        v = F.col(f"`{c}`").cast("double")
        finite = F.when(_finite(v), v)
        stats.append(F.struct(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
                              F.min(finite).alias("low"), F.max(finite).alias("high"), F.count(finite).alias("finite"),
                              F.count_if(v == -float("inf")).alias("lowest"), F.count_if(v == float("inf")).alias("highest")))
    rows = dict(zip(columns, df.agg(*(s.alias(f"s{i}") for i, s in enumerate(stats))).first())) if columns else {}
    places = {c: {math.floor(p * (r["count"] - 1)) + k for _, p in QUARTILES for k in (0, 1)} for c, r in rows.items()}
    ranks = {c: {k - r["lowest"] for k in places[c] if 0 <= k - r["lowest"] < r["finite"]} for c, r in rows.items()}
    found = values_at_ranks(df, {c: (r["low"], r["high"]) for c, r in rows.items()}, ranks)

    def at(c: str, rank: int) -> float:
        r = rows[c]
        if rank < r["lowest"]:
            return -math.inf
        rank -= r["lowest"]
        return found[c, rank] if rank < r["finite"] else math.inf if rank < r["finite"] + r["highest"] else math.nan

    def quartile(c: str, p: float) -> float | None:
        place = p * (rows[c]["count"] - 1)
        if place < 0:
            return None
        low, share = at(c, math.floor(place)), place - math.floor(place)
        return low + share * (at(c, math.floor(place) + 1) - low) if share else low

    out = [(c, r["count"], r["mean"], r["std"], r["min"], *(quartile(c, p) for _, p in QUARTILES), r["max"]) for c, r in rows.items()]
    return df.sparkSession.createDataFrame(
        out, "column_name string, count long, mean double, std double, min double, q25 double, q50 double, q75 double, max double")


def describe_categorical(df: DataFrame, columns) -> DataFrame:
    """count, unique, top (most frequent, ties to the smallest) and freq per text column."""
    per_value = (_long_values(df, columns, "string")
                 .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    summary = per_value.groupBy("column_name").agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct(-F.col("cnt"), F.col("value"))).alias("top"),
        F.max("cnt").alias("freq"))
    out = _column_names(df, columns).join(summary, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top",
                      F.col("freq").cast("long").alias("freq"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-NULL value of ``column``, most frequent first."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(column)))


def sample_rows(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed and table.

    Each row draws a seeded hash of its values, and the n smallest draws are kept. A pass
    that counts rows by hash prefix finds the prefix that holds the n-th smallest draw; the
    sample is then a filter on the table. Only rows with this prefix are ranked. In very
    large tables another pass splits the prefix, until few rows share it.
    """
    if n <= 0:
        return df.limit(0)
    drawn = df.withColumn("_draw", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns]))
    bits, prefix, wanted = 0, 0, n
    while True:
        bits += DRAW_BITS
        inside = drawn if bits == DRAW_BITS else drawn.where(_prefix(bits - DRAW_BITS) == prefix)
        counts = sorted(map(tuple, inside.groupBy(_prefix(bits).alias("p")).agg(F.count(F.lit(1))).collect()))  # at most 2 ** DRAW_BITS
        for prefix, rows in counts:
            if rows >= wanted:
                break
            wanted -= rows
        else:
            return df  # no more than n rows
        if rows <= FEW_ROWS or bits == 64:
            break
    last = drawn.where(_prefix(bits) == prefix).orderBy("_draw", *[F.col(f"`{c}`") for c in df.columns]).limit(wanted)
    return drawn.where(_prefix(bits) < prefix).unionAll(last).drop("_draw")


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of a row's draw, as a number that keeps the order of draws."""
    return F.shiftright("_draw", 64 - bits) if bits < 64 else F.col("_draw")


def numeric_columns(df: DataFrame) -> list[str]:
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
