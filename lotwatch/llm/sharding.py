"""Sharding by consistent hashing with bounded loads.

Shards own arcs of a ring through many virtual nodes, and a document belongs to the next virtual
node clockwise of its id's hash. A shard takes its own documents up to its limit; the rest continue
clockwise to the next shard with room. Only counts per ring cell, a table of fixed size, are needed
to work out where the documents of a cell go. Documents then look up their cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.sources.tables import read_table

SHARDS = 24
VIRTUAL_NODES = 64
RING_CELLS = 1 << 14


def ring_cell(doc_id: Column, text: Column) -> Column:
    """Cell of the ring that a document hashes to. Documents without an id go by their text."""
    return F.pmod(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), F.lit(RING_CELLS)).cast("int")


def ring(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Each cell's shard, and the arc (run of cells before one virtual node) it lies in."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select(F.col("id").alias("node"), F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"))
        .groupBy(F.pmod(F.xxhash64("node"), F.lit(RING_CELLS)).cast("int").alias("cell"))
        .agg(F.min("shard").alias("shard"))
    )
    from_the_end = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    onward = F.last("shard", ignorenulls=True).over(from_the_end)
    first_node = F.first("shard", ignorenulls=True).over(
        Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    passed = F.count("shard").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = spark.range(RING_CELLS).select(F.col("id").cast("int").alias("cell"))
    return cells.join(nodes, "cell", "left").select(
        "cell", F.coalesce(onward, first_node).alias("shard"), passed.cast("int").alias("arc")
    )


def _overflow_stops(arcs: Column, shards: int) -> Column:
    """Walk the ring twice with the documents that found their shard full.

    ``arcs`` lists, clockwise, each arc's shard and overflowing rows; ``room`` rows are free in each
    shard. Returns the stops where rows got off: shard, first slot, and the range of overflowing
    rows, counted in ring order.
    """

    def visit(state: Column, arc: Column) -> Column:
        waiting = state["waiting"] + arc["over"]
        room = state["room"][arc["shard"]]
        off = F.least(waiting, room["free"])
        stop = F.struct(
            arc["shard"].alias("shard"), room["next"].alias("slot"),
            state["gone"].alias("since"), (state["gone"] + off).alias("until"),
        )
        return F.struct(
            (waiting - off).alias("waiting"),
            (state["gone"] + off).alias("gone"),
            F.transform(
                state["room"],
                lambda r, i: F.when(
                    i == arc["shard"],
                    F.struct((r["free"] - off).alias("free"), (r["next"] + off).alias("next")),
                ).otherwise(r),
            ).alias("room"),
            F.when(off > 0, F.concat(state["stops"], F.array(stop)))
            .otherwise(state["stops"]).alias("stops"),
        )

    zero = F.lit(0).cast("long")
    start = F.struct(
        zero.alias("waiting"), zero.alias("gone"), F.col("room"),
        F.expr("cast(array() as array<struct<shard:int,slot:bigint,since:bigint,until:bigint>>)")
        .alias("stops"),
    )
    again = F.transform(arcs, lambda a: F.struct(a["arc"], a["shard"], zero.alias("over")))
    return F.aggregate(F.concat(arcs, again), start, visit)["stops"]


def ring_plan(counts: DataFrame, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """Where the rows of each cell go: rows ``since < row <= until`` of a cell fill ``shard`` from
    ``slot`` on.

    ``counts`` has the number of ``rows`` of each ``cell``. With no slack, shards get equal row
    counts up to one; with slack, none gets over ``1 + slack`` times the mean, and fewer rows leave
    their first shard.
    """
    spark = counts.sparkSession
    everything = Window.partitionBy()
    in_shard = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    in_ring = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("rows").over(everything)
    even = F.floor(total / shards) + (F.col("shard") < total % shards).cast("long")
    limit = even if not slack else F.ceil(total * F.lit((1 + slack) / shards))
    zero = F.lit(0).cast("long")
    cells = (
        ring(spark, shards)
        .join(counts, "cell", "left")
        .fillna(0, ["rows"])
        .withColumn("limit", limit)
        .withColumn("before", F.coalesce(F.sum("rows").over(in_shard), zero))
        .withColumn("own", F.greatest(zero, F.least("rows", F.col("limit") - F.col("before"))))
        .withColumn("over", F.col("rows") - F.col("own"))
        .withColumn("over_before", F.coalesce(F.sum("over").over(in_ring), zero))
    )
    every_shard = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    taken = cells.groupBy("shard").agg(F.sum("own").alias("next"), F.max("limit").alias("limit"))
    # A shard without an arc takes no rows of its own and is passed by.
    room = (
        every_shard.join(taken, "shard", "left").fillna(0, ["next", "limit"])
        .select("shard", F.struct((F.col("limit") - F.col("next")).alias("free"), "next").alias("r"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "r"))), lambda x: x["r"])
             .alias("room"))
    )
    arcs = cells.groupBy("arc", "shard").agg(F.sum("over").alias("over"))
    stops = (
        arcs.agg(F.array_sort(F.collect_list(F.struct("arc", "shard", "over"))).alias("arcs"))
        .join(room, F.lit(True))
        .select(F.explode(_overflow_stops(F.col("arcs"), shards)).alias("stop"))
        .agg(F.collect_list("stop").alias("stops"))
    )
    from_over = F.col("over_before") - F.col("own")
    moved = F.transform(
        F.filter(
            F.col("stops"),
            lambda s: (s["since"] < F.col("over_before") + F.col("over"))
            & (s["until"] > F.col("over_before")),
        ),
        lambda s: F.struct(
            F.greatest(s["since"] - from_over, F.col("own")).alias("since"),
            (s["until"] - from_over).alias("until"),
            s["shard"].alias("shard"),
            (s["slot"] + F.greatest(F.col("over_before") - s["since"], zero)).alias("slot"),
        ),
    )
    stay = F.struct(zero.alias("since"), F.col("own").alias("until"), F.col("shard"),
                    F.col("before").alias("slot"))
    pieces = F.when(F.col("over") > 0, F.concat(F.array(stay), moved)).otherwise(F.array(stay))
    return (
        cells.where("rows > 0").join(stops, F.lit(True))
        .select("cell", F.inline(pieces))
        .where("until > since")
    )


def shard_documents(documents: DataFrame, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, a gapless number within the shard, to every row.

    Needs ``doc_id`` and ``text``; other columns pass through, and columns named shard or slot are
    replaced. Rows with equal ids share a ring cell but are placed one by one, so copies may end up
    in different shards where one is full. Documents without an id are placed by their text. An
    empty table gives no rows.
    """
    place = "ring cell of the row"
    row = "row in its ring cell"
    others = documents.drop("shard", "slot")
    celled = others.withColumn(place, ring_cell(F.col("doc_id"), F.col("text")))
    counts = celled.groupBy(F.col(place).alias("cell")).agg(F.count("*").alias("rows"))
    plan = ring_plan(counts, shards, slack).select(
        F.col("cell").alias("plan cell"), F.col("since").alias("plan since"),
        F.col("until").alias("plan until"), "shard", F.col("slot").alias("plan slot"),
    )
    order = Window.partitionBy(place).orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    return (
        celled.withColumn(row, F.row_number().over(order).cast("long"))
        .join(plan, (F.col(place) == F.col("plan cell")) & (F.col(row) > F.col("plan since"))
              & (F.col(row) <= F.col("plan until")))
        .select(*[F.col(f"`{c}`") for c in others.columns], "shard",
                (F.col("plan slot") + F.col(row) - 1
                 - F.when(F.col("plan since") > 0, F.col("plan since")).otherwise(0)).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards with equal row counts."""
    text = F.col("text")
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_documents(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
