"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's shingles over the 32-bit numbers; a second one, shifted by one
place per coordinate, gives all coordinates of the signature. Documents that agree in all rows of a
band share a bucket, and links are confirmed on the full shingle sets.

A bucket of many near copies isn't expanded into pairs. All its members are compared with its hub,
the member that shares most buckets, which joins nearly all that belong together. Members that stay
apart from their hub's group look for others by their rarest shingles, of which any similar document
must have one. So no pair that shares a band is lost, and what all copies have in common brings
nobody together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.llm.components import connected_components
from lotwatch.llm.words import SPACED_LOWER, mix, span_hashes, text_slices, windows_of, words_of
from lotwatch.session import new_run_folder
from lotwatch.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
COORDINATES = 192
PAIRS_PER_MISS = 3_500_000
SIGNATURE_SLICE = 1 << 19
# Sizes of sets that differ by less are looked up together.
SIZE_STEP = 1.05
NO_ID = np.iinfo(np.int64).max
# A document is told by its id and its text's hash, as ids may be missing or repeated.
NODE = "struct<id:long,text_hash:long>"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; under five words, all words are one shingle."""
    words = words_of(texts, SPACED_LOWER)
    at, hashes = windows_of(words, SHINGLE_WORDS)
    bounds = np.searchsorted(at, words.offsets)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    counts = np.diff(words.offsets)
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        sets[row] = span_hashes(words.hashes, words.offsets[row : row + 1], words.offsets[row + 1 : row + 2])
    return sets


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands, and of rows in each, that bring together pairs of this similarity or more.

    A pair right at the limit shares no band less than once in ``PAIRS_PER_MISS``. Longer bands bring
    fewer unlike documents together, so they are as long as ``COORDINATES`` coordinates allow.
    """
    shapes = [(ceil(-log(PAIRS_PER_MISS) / log1p(-((percent / 100) ** rows))), rows) for rows in range(1, 17)]
    return max((s for s in shapes if s[0] * s[1] <= COORDINATES), key=lambda s: s[1], default=shapes[0])


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One key per band for each non-empty set."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1].astype(np.int64)
    placed = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, np.uint64)
        for shift in range(band * rows, (band + 1) * rows):
            low = np.minimum.reduceat(_second_permutation(placed + np.uint32(shift)), starts)
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + low)
        keys[:, band] = key
    return keys


def _sign(bands_of_set: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SIGNATURE_SLICE):
            sets = shingle_sets(batch["text"])
            some = [s for s in sets if len(s)]
            bands: list = [None] * len(sets)
            if some:
                keys = iter(band_keys(some, bands_of_set, rows).view(np.int64))
                bands = [next(keys) if len(s) else None for s in sets]
            # Sums over a set, told apart by its size, stand for the whole set.
            sums = [[int(mix(s + np.uint64(k)).sum().view(np.int64)) for s in sets] for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[0], pa.int64()),
                 pa.array(sums[1], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["node", "n", "sum_a", "sum_b", "bands"],
            )

    return sign


def _compare(percent: int):
    """Keep the pairs whose common shingles are enough of all shingles of both."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, "hub_text"), "text"):
            hubs = [tuple(hub.values()) for hub in batch["hub"].to_pylist()]
            rows = {hub: row for row, hub in enumerate(hubs)}
            hub_sets = dict(zip(rows, shingle_sets(batch["hub_text"].take(pa.array(rows.values()))), strict=True))
            similar = []
            for hub, own in zip(hubs, shingle_sets(batch["text"]), strict=True):
                common = len(np.intersect1d(own, hub_sets[hub], assume_unique=True))
                union = len(own) + len(hub_sets[hub]) - common
                similar.append(100 * common >= percent * union)
            yield batch.select(["hub", "node"]).filter(pa.array(similar, pa.bool_()))

    return compare


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``hub`` and ``node`` that are similar, as links ``a`` and ``b``."""
    hub_texts = texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text"))
    return (
        pairs.select("hub", "node").join(texts, "node").join(hub_texts, "hub")
        .mapInArrow(_compare(percent), f"hub {NODE}, node {NODE}").toDF("a", "b").checkpoint()
    )


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch["text"])
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        yield pa.RecordBatch.from_arrays(
            [batch["node"].take(pa.array(rows)), pa.array(np.concatenate(sets).view(np.int64))], ["node", "shingle"]
        )


def _needed(size: Column, other: Column, percent: int) -> Column:
    """Common shingles that two similar sets of these sizes have at least."""
    return (size + other) * percent / (100 + percent)


def _links(buckets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links among the members of the buckets, enough to join all that are linked.

    ``buckets`` has a ``key``, ``node``, its set size ``n`` and its ``weight`` per membership.
    """
    hubs = buckets.groupBy("key").agg(
        F.max(F.struct("weight", "node"))["node"].alias("hub"), (F.count("*") > 2).alias("crowded")
    )
    pairs = (
        buckets.join(hubs, "key")
        .groupBy("hub", "node").agg(F.first("n").alias("n"), F.max("crowded").alias("crowded"))
        .checkpoint()
    )
    links = _confirmed(pairs.where("hub <> node"), texts, percent)

    groups = connected_components(links)
    group_of = lambda node: groups.select(F.col("node").alias(node), F.col("component").alias(f"{node}_group"))
    family = (
        pairs.where("crowded").join(group_of("node"), "node", "left").join(group_of("hub"), "hub", "left")
        .withColumn("group", F.coalesce("node_group", "node"))
        .withColumn("apart", F.col("group") != F.coalesce("hub_group", "hub"))
        .select("hub", "node", "n", "group", "apart").checkpoint()
    )
    open_hubs = family.groupBy("hub").agg(F.max("apart").alias("open")).where("open")
    members = family.join(open_hubs, "hub", "left_semi").groupBy("node").agg(
        F.first("n").alias("n"), F.first("group").alias("group"), F.max("apart").alias("apart")
    ).checkpoint()
    return links.union(_confirmed(_could_link(members, texts, percent), texts, percent))


def _could_link(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs of a member that is ``apart`` and one of another ``group`` that may be similar.

    With each set in the order of how rare its shingles are, the first one that two sets share has
    all others behind it. So it must leave as many as two similar sets of their sizes share. What
    comes later in a set needs no look-up, which spares nearly all of what many copies have in
    common. Sizes are looked up in classes, as more must be shared with a larger set.
    """
    shingles = texts.join(members, "node", "left_semi").mapInArrow(_each_shingle, f"node {NODE}, shingle long")
    times = shingles.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    common_first = Window.partitionBy("node").orderBy(F.desc("times"), F.desc("shingle"))
    n, share = F.col("n"), percent / 100
    ordered = (
        shingles.join(times, "shingle").withColumn("left", F.row_number().over(common_first))
        .join(members, "node").where(F.col("left") >= n * share).checkpoint()
    )
    size_class = lambda size: F.floor(F.log(size) / log(SIZE_STEP))
    reach = F.explode(F.sequence(size_class(n * share), size_class(n / share))).alias("class")
    least_size = F.greatest(F.pow(F.lit(SIZE_STEP), "class") * 0.999, n * share)
    a = ordered.where("apart").select("*", reach).where(F.col("left") >= _needed(n, least_size, percent) - 0.001)
    b = ordered.withColumn("class", size_class(n))
    a, b = a.alias("a"), b.alias("b")
    return a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") == F.col("b.class"))
        & (F.col("a.group") != F.col("b.group")) & (~F.col("b.apart") | (F.col("a.node") < F.col("b.node")))
        & (F.least("a.left", "b.left") >= _needed(F.col("a.n"), F.col("b.n"), percent) - 0.001),
    ).select(F.col("b.node").alias("hub"), "a.node").distinct()


def near_duplicate_groups(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar.

    Needs ``doc_id`` and ``text``; other columns are not read. Returns a row per document row:
    doc_id, text_hash, n_shingles, component_id, the smallest doc_id that links lead to,
    component_text_hash, the hash of that document's text, and whether the row is that document, as
    ``kept``. Two documents are linked if their common shingles are at least ``percent`` (1 to 99) of
    all shingles of both. A pair right at that limit fails to share a band, and so to be compared,
    less than once in three million times.

    Null and empty texts have no shingles and stay by themselves. Different texts are different
    documents, also without an id or under the same one; component_id and component_text_hash
    together tell their groups apart. Missing ids come after all others. Rows that repeat both id and
    text are one document and have the same result.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID)))
    texts = documents.select(
        F.struct(number.alias("id"), F.xxhash64("text").alias("text_hash")).alias("node"), "text"
    )
    signed = f"{folder}/signatures"
    texts.mapInArrow(
        _sign(*band_shape(percent)), f"node {NODE}, n long, sum_a long, sum_b long, bands array<long>"
    ).write.parquet(signed)
    signatures = spark.read.parquet(signed)

    same = ["n", "sum_a", "sum_b"]
    sets = signatures.where("n > 0").groupBy(*same).agg(F.min(F.struct("node", "bands")).alias("first"))
    members = sets.select("first.node", "n", F.explode("first.bands").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = members.join(shared, "key").checkpoint()
    weights = buckets.groupBy("node").agg(F.sum("members").alias("weight")).checkpoint()
    candidates = f"{folder}/candidates"
    repeated = signatures.groupBy("node").count().where("count > 1").join(weights, "node", "left_semi").checkpoint()
    once = texts.join(weights.join(repeated, "node", "left_anti"), "node", "left_semi")
    once.union(texts.join(repeated, "node", "left_semi").dropDuplicates(["node"])).write.parquet(candidates)
    links = _links(
        buckets.select("key", "node", "n").join(weights, "node"), spark.read.parquet(candidates), percent
    )
    copies = signatures.select("node", *same).join(
        sets.select(*same, F.col("first.node").alias("first")), same, "left"
    )
    groups = connected_components(links)
    return copies.join(
        groups.select(F.col("node").alias("first"), "component"), "first", "left"
    ).withColumn("component", F.coalesce("component", "first", "node")).select(
        F.nullif("node.id", F.lit(int(NO_ID))).alias("doc_id"),
        "node.text_hash",
        F.col("n").alias("n_shingles"),
        F.nullif("component.id", F.lit(int(NO_ID))).alias("component_id"),
        F.col("component.text_hash").alias("component_text_hash"),
        (F.col("node") == F.col("component")).alias("kept"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
