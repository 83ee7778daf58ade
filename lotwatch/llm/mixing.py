"""Mixing the sources of a corpus to target shares by repeating or leaving out documents.

A source of ``source_size`` words with a target of ``target`` words takes each of its documents
``target / source_size`` times on average. The whole part of that number is certain. The fraction is
settled by pivotal rounding: two documents with open fractions exchange words, in a random direction
that keeps every document's expected copies, until one of them is in or out. The number of words a
source takes therefore stays at its target up to the length of the last open document.

So that a short document is the last one, those that are long for their source are settled first, the
longest before the others. Each exchanges words with all that are left of its source together. Only
few documents can be long for their source. The others are settled in blocks, one open document per
block goes on to the next level, and a few levels form a reduction tree over any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.session import shared_root
from lotwatch.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
BLOCK_ROWS = 256
SALTS = 256
# A document is long if it holds more than this part of its source's words, so fewer than 1024 are.
LONG_PART = 1 / 1024
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words between white space; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_copies: float = MAX_COPIES) -> DataFrame:
    """Share the words of all sources by weight, none above ``max_copies`` times its own words.

    ``sources`` has one row per source with ``source_size`` and ``weight``. What a source at its
    limit can't take is shared among the others by weight. Sources fill up in the order of limit to
    weight. Were the first ones full, the others would get a number of words per weight that rises
    with each source rightly taken for full and falls after that, so the highest is the right one.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    fill = Window.orderBy(limit / F.col("weight"), F.col("source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    per_weight = (
        F.sum(F.col("source_size").cast("double")).over(everything)
        - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("rate", per_weight)
        .withColumn("target", F.least(limit, F.max("rate").over(everything) * F.col("weight")))
        .drop("rate")
    )


def _settle(items: Column, seed: int) -> Column:
    """Pair the open documents of one block until one is left.

    Each item has an ``id``, a ``size`` and ``mass``, its size times its fraction. Returns the last
    open item and, for each other one, whether it is taken once more.
    """

    def pair(state: Column, b: Column) -> Column:
        a = state["open"]
        rise = F.least(a["size"] - a["mass"], b["mass"])
        fall = F.least(a["mass"], b["size"] - b["mass"])
        chance = F.pmod(F.xxhash64(F.lit(seed), a["id"], b["id"]), F.lit(1 << 52)) / F.lit(1 << 52)
        up = chance * (rise + fall) < fall
        a_done = F.when(up, a["size"] - a["mass"] <= b["mass"]).otherwise(
            a["mass"] <= b["size"] - b["mass"]
        )
        shift = F.when(up, rise).otherwise(-fall)
        still = F.when(a_done, _item(b, b["mass"] - shift)).otherwise(_item(a, a["mass"] + shift))
        settled = F.struct(
            F.when(a_done, a["id"]).otherwise(b["id"]).alias("id"), (a_done == up).alias("taken")
        )
        return F.struct(
            still.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled")
        )

    nothing = F.expr("cast(array() as array<struct<id:struct<doc_id:bigint,size:bigint,rows:bigint>,taken:boolean>>)")
    start = F.struct(_item(items[0], items[0]["mass"]).alias("open"), nothing.alias("settled"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, pair)


def _settle_long(items: Column, size: Column, target: Column, max_copies: float, seed: int) -> Column:
    """Copies of each long document of a source, and the words left to take from the others.

    Each document's turn starts with the share that the open part of the source has by then. A choice
    that would leave the rest with less than nothing or more than its limit to take gives way to the
    other one; where both would, the nearer one counts.
    """

    def turn(state: Column, item: Column) -> Column:
        share = F.least(state["wanted"] / state["open"], F.lit(float(max_copies)))
        whole = F.floor(share)
        chance = F.pmod(F.xxhash64(F.lit(seed), item["id"]), F.lit(1 << 52)) / F.lit(1 << 52)
        rest = state["open"] - item["size"]
        can_rise = state["wanted"] >= (whole + 1) * item["size"]
        can_fall = state["wanted"] - whole * item["size"] <= rest * max_copies
        more = (share > whole) & (
            F.when(can_rise & can_fall, chance < share - whole)
            .when(can_rise | can_fall, can_rise)
            .otherwise(share - whole >= 0.5)
        )
        copies = whole + more.cast("long")
        settled = F.struct(item["id"].alias("id"), copies.alias("copies"))
        return F.struct(
            F.greatest(state["wanted"] - copies * item["size"], F.lit(0.0)).alias("wanted"),
            rest.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"),
        )

    nothing = F.expr("cast(array() as array<struct<id:struct<doc_id:bigint,size:bigint,rows:bigint>,copies:bigint>>)")
    start = F.struct(target.alias("wanted"), size.cast("double").alias("open"), nothing.alias("settled"))
    return F.aggregate(items, start, turn)


def _item(of: Column, mass: Column) -> Column:
    return F.struct(of["size"].alias("size"), mass.alias("mass"), of["id"].alias("id"))


def _with_source(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Join what is known of each source to its documents; a large source is spread over many tasks."""
    salt = F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS))
    spread = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = F.col("named").eqNullSafe(F.col("source")) & (F.col("salt") == F.col("part"))
    return (
        documents.withColumnRenamed("source", "named").withColumn("salt", salt)
        .join(spread, same).drop("named", "salt", "part")
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, max_copies: float = MAX_COPIES, seed: int = 1
) -> DataFrame:
    """How often a mix takes each document.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (long); ``weights`` has one ``weight`` per
    ``source``. Returns one row per document row: doc_id, source, size, source_size, target, copies.
    The same rows and seed give the same mix. A null source is a source like any other. Rows equal
    in all three columns get the same number of copies. Documents without words add nothing to a
    mix and get the whole part of their share. An empty table gives no rows.
    """
    shared_root(documents.sparkSession)
    distinct = (
        documents.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    )
    sources = distinct.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("documents")
    )
    weight_of = weights.select(F.col("source").alias("named"), "weight")
    targets = source_targets(
        sources.join(weight_of, F.col("source").eqNullSafe(F.col("named"))).drop("named"), max_copies
    ).checkpoint()
    most = targets.agg(F.max("documents")).first()[0] or 0

    words = F.col("size") * F.col("rows")
    known = ["source", "source_size", "target", "documents"]
    shared = _with_source(distinct, targets.select(*known))
    is_long = words > F.col("source_size") * F.lit(LONG_PART)
    long_item = F.struct(
        words.cast("double").alias("size"), F.struct("doc_id", "size", "rows").alias("id")
    )
    long_ones = (
        shared.where(is_long).groupBy(*known)
        .agg(F.reverse(F.array_sort(F.collect_list(long_item))).alias("items"))
        .withColumn("state", _settle_long(F.col("items"), F.col("source_size"), F.col("target"), max_copies, seed))
        .drop("items").checkpoint()
    )
    rest = long_ones.select(F.col("source").alias("named"), "state.wanted", "state.open")
    left = targets.join(rest, F.col("source").eqNullSafe(F.col("named")), "left").select(
        *known, F.coalesce("wanted", "target").alias("wanted"), F.coalesce("open", "source_size").alias("open")
    )
    share = F.least(F.try_divide("wanted", "open"), F.lit(float(max_copies)))
    whole = (
        _with_source(distinct, left).where(~is_long)
        .withColumn("share", F.coalesce(share, F.lit(0.0)))
        .withColumn("whole", F.floor("share"))
        .select("doc_id", "size", "rows", *known, "share", "whole")
    )
    kept = [*known, "share", "whole"]
    fraction = F.col("share") - F.col("whole")
    level = whole.where((words > 0) & (fraction > 0)).select(
        *kept,
        F.struct(
            words.cast("double").alias("size"),
            (words * fraction).alias("mass"),
            F.struct("doc_id", "size", "rows").alias("id"),
        ).alias("item"),
    )
    settled = [whole.where((words == 0) | (fraction == 0)).withColumn("taken", F.lit(False))]
    width = BLOCK_ROWS
    while True:
        blocks = F.ceil(F.col("documents") / F.lit(width))
        rounds = (
            level.groupBy(*kept, F.pmod(F.xxhash64(F.lit(width), "item.id"), blocks).alias("block"))
            .agg(_settle(F.reverse(F.array_sort(F.collect_list("item"))), seed).alias("state"))
            .checkpoint()
        )
        done = rounds.select(*kept, F.explode("state.settled").alias("one"))
        settled.append(done.select("one.id.*", *kept, "one.taken"))
        level = rounds.select(*kept, F.col("state.open").alias("item"))
        if width >= most:
            break
        width *= BLOCK_ROWS
    chance = F.pmod(F.xxhash64(F.lit(seed), "item.id"), F.lit(1 << 52)) / F.lit(1 << 52)
    last = level.withColumn("taken", chance * F.col("item.size") < F.col("item.mass"))
    settled.append(last.select("item.id.*", *kept, "taken"))

    every = settled[0]
    for part in settled[1:]:
        every = every.unionByName(part)
    columns = ["doc_id", "size", "rows", *known]
    copies = (F.col("whole") + F.col("taken").cast("long")).alias("copies")
    of_long = long_ones.select(*known, F.explode("state.settled").alias("one")).select("one.id.*", *known, "one.copies")
    each_row = F.explode(F.sequence(F.lit(1), F.col("rows")))
    return every.select(*columns, copies).unionByName(of_long).withColumn("row", each_row).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def ranked_weights(documents: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, weights))[F.pmod(rank, F.lit(len(weights)))]
    return documents.select("source").distinct().withColumn("weight", turn)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix with weights 5, 2 and 1 takes from every document."""
    documents = read_table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized, ranked_weights(documents))
    return mixed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies",
    )
