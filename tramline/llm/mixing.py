"""Mixing sources to target weights that change over the training run.

Each source has a weight schedule: weights at points of training time between
0 and 1, joined by straight lines.  The integral of a schedule sets how many
words of the source the whole run takes, and its running integral says how
much of that is due by any moment.  A document that starts at a given word of
its source's demand is therefore trained on at the time where the running
integral reaches that word.  Sorting documents by this position gives the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def integrated(knots: Column) -> Column:
    """Schedule knots (time, weight) as pieces with the area before each and its own area."""
    pieces = F.transform(
        F.sequence(F.lit(1), F.size(knots) - 1),
        lambda i: F.struct(
            F.get(knots, i - 1)["time"].alias("time"),
            (F.get(knots, i)["time"] - F.get(knots, i - 1)["time"]).alias("length"),
            F.get(knots, i - 1)["weight"].alias("first"),
            F.get(knots, i)["weight"].alias("last")))
    area = lambda p: p["length"] * (p["first"] + p["last"]) / 2
    return F.transform(pieces, lambda p, i: F.struct(
        p["time"].alias("time"), p["length"].alias("length"), p["first"].alias("first"), p["last"].alias("last"),
        area(p).alias("area"),
        F.aggregate(F.slice(pieces, 1, i), F.lit(0.0), lambda total, q: total + area(q)).alias("before")))


def time_of(pieces: Column, share: Column) -> Column:
    """The time by which ``share`` (0 to 1) of a schedule's whole area has passed."""
    whole = F.element_at(pieces, -1)["before"] + F.element_at(pieces, -1)["area"]
    wanted = share * whole
    piece = F.element_at(F.filter(pieces, lambda p: (p["before"] <= wanted) & (p["area"] > 0)), -1)
    due = F.least(wanted - piece["before"], piece["area"]) / piece["length"]
    root = F.sqrt(F.greatest(F.lit(0.0), piece["first"] ** 2 + 2 * (piece["last"] - piece["first"]) * due))
    return piece["time"] + piece["length"] * F.coalesce(F.try_divide(2 * due, piece["first"] + root), F.lit(0.0))


def source_targets(sizes: DataFrame, max_repeats: float) -> DataFrame:
    """Words to take from each source (columns source_size and pieces; one row per source).

    Targets share the words of all sources by integrated weight.  A target
    stops at ``max_repeats`` times its source's words, and the excess goes to
    the others by weight until no target is above.  With the sources in order
    of how soon they run out, the words per unit of weight left to the
    remaining ones rise while sources that do run out are set aside and fall
    afterwards, so the highest such level is the right one.  The windows hold
    one row per source, never documents.
    """
    last = F.element_at("pieces", -1)
    rows = sizes.withColumn("weight", F.coalesce(last["before"] + last["area"], F.lit(0.0))).withColumn(
        "most", max_repeats * F.col("source_size"))
    soonest = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), "source")
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (rows
            .withColumn("level", F.try_divide(
                F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)),
                F.sum("weight").over(after)))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.when(F.col("weight") <= 0, 0.0).otherwise(
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))))
            .drop("level", "most", "weight"))


def mix_sources(docs: DataFrame, schedules: DataFrame, size: str = "size", key: str = "doc_id",
                source: str = "source", max_repeats: float = 3.0) -> DataFrame:
    """``docs`` with the words that the mix takes of each document and when.

    ``schedules`` has one row per source: ``source`` (null for documents
    without one) and ``knots``, an array of structs (time, weight) from time 0
    to 1.  Added columns: ``source_size`` and ``target`` (words of the source
    and words to take from it), ``uses`` (one struct of ``repeat``, ``words``
    and ``position`` for each pass that reaches the document, where words may
    be fewer than its size at the very end of the demand) and ``taken`` (their
    words).  Added columns replace columns of the same names.

    Within a source, documents follow each other in the order of a hash of
    ``key`` and ``size``, so reruns agree.  Running totals come in two steps:
    over about the square root of the row count of hash ranges, then within a
    range.  No window holds more rows than that, however large the source is.
    A document of size 0 has no uses; a source without a schedule has target 0.
    """
    if not docs.take(1):
        return docs.withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "uses": F.lit(None).cast(
            "array<struct<repeat:int,words:long,position:double>>"), "taken": F.lit(0).cast("long")})
    named = lambda c: F.struct(F.col(c).isNull().alias("missing"), F.coalesce(F.col(c), F.lit("")).alias("name"))
    ranges = max(1, round(docs.count() ** 0.5))
    order = F.xxhash64(F.col(key), F.col(size))
    rows = docs.drop("source_size", "target", "uses", "taken").withColumns({
        "_source": named(source), "_order": order, "_range": F.pmod(F.shiftrightunsigned(order, 1), F.lit(ranges))})
    parts = rows.groupBy("_source", "_range").agg(F.sum(size).alias("words"))
    sizes = (parts.groupBy("_source").agg(F.sum("words").alias("source_size"))
             .join(schedules.select(named("source").alias("_source"), integrated(F.col("knots")).alias("pieces")),
                   "_source", "left")
             .withColumnRenamed("_source", "source"))
    targets = source_targets(sizes, max_repeats).withColumnRenamed("source", "_source")
    starts = parts.select(
        "_source", "_range", F.coalesce(F.sum("words").over(
            Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_start")).join(targets.withColumnRenamed("pieces", "_pieces"), "_source")
    within = Window.partitionBy("_source", "_range").orderBy("_order", key, size).rowsBetween(
        Window.unboundedPreceding, -1)
    first = F.col("_start") + F.coalesce(F.sum(size).over(within), F.lit(0))
    passes = F.ceil(F.try_divide("target", "source_size")).cast("int")
    begins = lambda i: F.col("_first") + i * F.col("source_size")
    uses = F.transform(F.sequence(F.lit(0), passes - 1), lambda i: F.struct(
        i.alias("repeat"),
        F.greatest(F.lit(0), F.least(F.col(size), F.round(F.col("target") - begins(i)).cast("long"))).alias("words"),
        time_of(F.col("_pieces"), begins(i) / F.col("target")).alias("position")))
    return (rows.join(starts, ["_source", "_range"]).withColumn("_first", first)
            .withColumn("uses", F.when((F.col("target") > 0) & (F.col(size) > 0),
                                       F.filter(uses, lambda u: u["words"] > 0)).otherwise(F.array()))
            .withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"]))
            .drop("_source", "_range", "_order", "_start", "_first", "_pieces"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document (columns of ``uses`` in front), range-sorted by position."""
    rows = mixed.select(F.inline("uses"), *[c for c in mixed.columns if c not in ("uses", "repeat", "words", "position")])
    return rows.repartitionByRange("position").sortWithinPartitions("position")


def drifting_weights(docs: DataFrame, weights: tuple[float, ...], drifts: tuple[float, ...],
                     source: str = "source") -> DataFrame:
    """Schedules that change over the run: sources in code-point order, null last, get ``weights`` over and over.

    A source's weight moves in a straight line from ``1 - drift`` to
    ``1 + drift`` times its value, so it counts as much over the whole run as
    without drift; ``drifts`` from -1 to 1 repeat in the same way.  The
    numbering window holds one row per source.
    """
    numbered = docs.select(F.col(source).alias("source")).distinct().withColumn(
        "n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    own = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("n") % len(values))
    return numbered.select("source", F.array(*[
        F.struct(F.lit(t).alias("time"), (own(weights) * (1 + side * own(drifts))).alias("weight"))
        for t, side in ((0.0, -1), (1.0, 1))]).alias("knots"))


def fixed_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """Constant schedules; see ``drifting_weights``."""
    return drifting_weights(docs, weights, (0.0,), source)
