"""Exact search for the highest inner products with a bit-sliced index.

Vector components become integers. The index keeps, per block of rows, one bitmap for each bit of
each component. A query adds the bitmaps of the bits its own components select, with full adders on
whole bitmaps, which gives the score of every row of the block as bit slices. The top rows are then
read off from the most significant slice down; where rows tie at the boundary, the smallest ids win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.sources.tables import read_table

BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 256
TOP = 5
SCALE = 256


def quantised(vectors: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``values``, each component x as floor(scale * x).

    Vectors that are null or have a null or non-finite component are left out.
    """
    finite = F.forall(
        column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    values = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(column).isNotNull() & finite).select(
        F.col("vec_id").cast("long"), values.alias("values")
    )


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    out = np.zeros((len(values), width), np.int64)
    for row, of in enumerate(values):
        out[row, : len(of)] = of
    return out


def _build(width: int):
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        values = _matrix(rows["values"], width)
        low = int(values.min(initial=0))
        bits = max(1, int(values.max(initial=0) - low).bit_length())
        pad = -len(rows) % 64
        shifted = np.pad((values - low).T, ((0, 0), (0, pad)))
        slices = np.stack([np.packbits((shifted >> b) & 1, axis=1, bitorder="little")
                           for b in range(bits)], axis=1)
        return pd.DataFrame({
            "block": [rows["block"].iloc[0]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "low": [low], "bits": [bits], "slices": [slices.tobytes()],
        })

    return build


def _pack_queries(width: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "query_block": [rows["query_block"].iloc[0]],
            "query_ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "queries": [_matrix(rows["values"], width).tobytes()],
        })

    return pack


def _sum_slices(columns: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Add bitmaps of the same weight until one is left of each; carries go to the next weight."""
    out, weight = [], 0
    nothing = np.zeros((1, next(iter(columns.values())).shape[1]), np.uint64)
    while weight <= max(columns):
        maps = columns.get(weight, nothing)
        carries = [columns[weight + 1]] if weight + 1 in columns else []
        while len(maps) > 1:
            if len(maps) == 2:
                a, b = maps
                carries.append((a & b)[None])
                maps = (a ^ b)[None]
                break
            third = len(maps) // 3
            a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            maps = np.concatenate([half ^ c, maps[3 * third :]])
        out.append(maps[0])
        if carries:
            columns[weight + 1] = np.concatenate(carries)
        weight += 1
    return out


def _top_rows(scores: list[np.ndarray], valid: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest scores; among equal ones the first rows."""
    chosen, open_, need = np.zeros_like(valid), valid, k
    for bits in reversed(scores):
        high = open_ & bits
        count = int(np.bitwise_count(high).sum())
        if count > need:
            open_ = high
        else:
            chosen, open_, need = chosen | high, open_ & ~bits, need - count
    rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (chosen, open_)]
    return np.concatenate([rows[0], rows[1][:need]])


def _search(width: int, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for batch in batches for row in batch.itertuples()):
            ids = np.frombuffer(pair.ids, np.int64)
            slices = np.frombuffer(pair.slices, np.uint64).reshape(width, pair.bits, -1)
            both = np.stack([slices, ~slices])
            every = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
            query_ids = np.frombuffer(pair.query_ids, np.int64)
            queries = np.frombuffer(pair.queries, np.int64).reshape(-1, width)
            found = []
            for query_id, query in zip(query_ids, queries, strict=True):
                size = np.abs(query)
                columns = {}
                # Bit b of a component counts 2^(b+s) for each bit s of the query's component. A
                # negative one counts the bits that are not set, which a constant makes up for.
                selected = [np.flatnonzero((size >> s) & 1) for s in range(int(size.max()).bit_length())]
                for weight in range(len(selected) + pair.bits - 1):
                    parts = [(which, weight - s) for s, which in enumerate(selected)
                             if len(which) and 0 <= weight - s < pair.bits]
                    if parts:
                        which = np.concatenate([w for w, _ in parts])
                        bit = np.concatenate([np.full(len(w), b) for w, b in parts])
                        columns[weight] = both[(query[which] < 0).astype(int), which, bit]
                scores = _sum_slices(columns) if columns else []
                own = np.flatnonzero(ids == query_id)
                valid = every
                if len(own):
                    valid = every.copy()
                    for row in own:
                        valid[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
                rows = _top_rows(scores, valid, k)
                shift = pair.low * int(query.sum()) + int(query[query < 0].sum()) * ((1 << pair.bits) - 1)
                score = np.full(len(rows), shift, np.int64)
                for weight, bits in enumerate(scores):
                    score += ((bits[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows], "score": score}))
            yield pd.concat(found)

    return search


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The k candidates with the highest integer inner product for every query, exactly.

    Both tables have ``vec_id`` and ``values`` (array<long>); scores must fit 63 bits. A row with
    the query's own id is no candidate. Returns query_id, rank (from 1), vec_id and score, with ties
    to the smaller vec_id; fewer than k rows where there are fewer candidates. Shorter vectors count
    as filled up with zeros. A query id that repeats is asked once, with the lowest of its vectors;
    repeated candidates each count. Without candidates or queries there are no rows.
    """
    rows, width = candidates.agg(F.count("*"), F.max(F.size("values"))).first()
    asked = queries.groupBy("vec_id").agg(F.min("values").alias("values"))
    query_count, query_width = asked.agg(F.count("*"), F.max(F.size("values"))).first()
    width = max(width or 1, query_width or 1)
    blocks, query_blocks = -(-rows // BLOCK_ROWS) or 1, -(-query_count // BLOCK_QUERIES) or 1
    # A small index has few blocks. Copies of each then share out the queries.
    partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = min(query_blocks, -(-partitions // blocks))
    index = (
        candidates.withColumn("block", F.pmod(F.xxhash64("vec_id", "values"), F.lit(blocks)).cast("int"))
        .groupBy("block")
        .applyInPandas(_build(width), "block int, ids binary, low long, bits long, slices binary")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    )
    packed = (
        asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)))
        .groupBy("query_block")
        .applyInPandas(_pack_queries(width), "query_block long, query_ids binary, queries binary")
        .withColumn("copy", (F.col("query_block") % copies).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Spark takes the queries for as small as they were before each block got them, and would send
    # them all through the driver.
    return (
        index.join(packed.hint("merge"), ["block", "copy"])
        .mapInPandas(_search(width, k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth vector."""
    vectors = quantised(read_table(spark, tables_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
