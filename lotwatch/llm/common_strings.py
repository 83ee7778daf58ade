"""Removal of strings that stand in an earlier document, byte by byte, with suffix arrays.

Two equal strings of 50 bytes hold the same 8 bytes of lowest hash. Neighbouring strings mostly share
these, so the text between two changes travels as one segment to the bucket that they name, and equal
strings meet there. Each bucket sorts its suffixes. A scan with a stack over the lengths that
neighbours have in common gives the tree of common prefixes: every node is a group of suffixes that
begin alike, with all their places. Groups whose places all follow the same byte are left out, as the
group that starts there covers them.

Of the 8 bytes, common ones count as highest, so no bucket gets all text around a frequent word. Which
ones are common comes from a sample. It only decides where strings meet, not which strings are found.

Segments that repeat within the texts a task has at hand are settled there. A passage that a third of
all documents share so reaches its bucket once for every 4 MB of text, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.words import SLICE_BYTES, SPACED, hash_order, mix, span_hashes, text_buffers, text_slices
from lotwatch.sources.tables import read_table

LENGTH = 50
ANCHOR = 8
# Strings that can share one anchor, and so the most that a segment holds.
REACH = LENGTH - ANCHOR + 1
PIECE = 1 << 16
ROWS = 1 << 14
BUCKET_BYTES = 4 << 20
# Text that a task packs for the buckets at once. More compresses better, as each gets a longer piece.
PACKED_BYTES = 32 << 20
ROWS_BYTES = 8 << 20
# Strings that a bucket sorts at once.
STRINGS = 1 << 20
# Anchors fall into cells by their lowest bits. A cell with more than this share of all text is common.
CELLS = 1 << 20
COMMON_SHARE = 1e-5
SAMPLE_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max
CODEC = pa.Codec("zstd", 6)
TEXT_CODEC = pa.Codec("zstd", 1)

PLACES = (("ids", "<i8"), ("texts", "<i8"), ("starts", "<i4"), ("counts", "<i4"))
PACKED = "bucket int, segments int, size long, packed binary, known boolean"
# A removed string's first byte in the upper half of ``span``, its length in the lower one.
SPANS = "id long, text_hash long, span long"


class Segments(NamedTuple):
    """Where runs of neighbouring strings start: document, text and byte, and how many there are."""

    ids: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Segments:
        return Segments(*(column[rows] for column in self))


def _eights(data: np.ndarray) -> np.ndarray:
    """The hash of every 8 bytes."""
    return mix(np.ndarray(len(data) - ANCHOR + 1, "<u8", data, strides=(1,)))


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def _find_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in text_slices(batches):
        data, _ = text_buffers(batch["text"])
        for first in range(0, len(data) - ANCHOR + 1, CELLS):
            own = np.ascontiguousarray(data[first : first + CELLS + ANCHOR - 1])
            counts += np.bincount(_cells(_eights(own)), minlength=CELLS)
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts > COMMON_SHARE * counts.sum()))], ["cell"])


def _common_cells(texts: DataFrame, size: int) -> np.ndarray:
    """Whether each cell is common, from about ``SAMPLE_BYTES`` of the texts' ``size`` bytes."""
    sample = texts.select("text").sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1)
    out = np.zeros(CELLS, bool)
    out[[row.cell for row in sample.repartition(1).mapInArrow(_find_common, "cell long").collect()]] = True
    return out


def _anchors(data: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The lowest hash of 8 bytes within every 50 bytes, where ``common`` cells count as highest."""
    out = np.empty(max(len(data) - LENGTH + 1, 0), np.uint64)
    for first in range(0, len(out), PIECE):
        own = np.ascontiguousarray(data[first : first + PIECE + LENGTH - 1])
        values = _eights(own)
        values = (values >> np.uint64(1)) | (common[_cells(values)].astype(np.uint64) << np.uint64(63))
        reach = 1
        while reach < REACH:
            step = min(reach, REACH - reach)
            values = np.minimum(values[:-step], values[step:])
            reach += step
        out[first : first + PIECE] = values
    return out


def _segments(
    data: np.ndarray, at: np.ndarray, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and number of strings of each segment, and its anchor. None crosses texts."""
    anchors = _anchors(data, common)
    inside = np.ones(len(anchors) + 1, bool)
    ends = at[1:][np.diff(at) > 0]
    crossing = (ends[:, None] - np.arange(1, LENGTH)).ravel()
    inside[crossing[(crossing >= 0) & (crossing < len(anchors))]] = False
    inside[-1] = False
    change = np.append(True, anchors[1:] != anchors[:-1]) if len(anchors) else anchors.astype(bool)
    edges = np.append(change, True) | np.append(True, inside[1:] != inside[:-1])
    edges[ends[ends < len(anchors)]] = True
    edge = np.flatnonzero(edges)
    starts, counts = edge[:-1], np.diff(edge)
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    # Text that repeats itself can keep one anchor for long.
    parts = -(-counts // REACH)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + step * REACH
    counts = np.minimum(np.repeat(counts, parts) - step * REACH, REACH)
    return starts, counts, anchors[starts]


def _packed(bucket: int, places: Segments, text: bytes = b"", known: bool = False) -> dict:
    """Steps from place to place, first all lowest bytes, then all next ones: these compress best."""
    steps = [np.diff(column.astype(dtype), prepend=column.dtype.type(0)) for column, (_, dtype) in zip(places, PLACES)]
    planes = [c.astype(dtype).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, (_, dtype) in zip(steps, PLACES)]
    whole = b"".join([*planes, text])
    return {"bucket": bucket, "segments": len(places.ids), "size": len(whole),
            "packed": CODEC.compress(whole, asbytes=True), "known": known}


def _unpacked(row: dict) -> tuple[Segments, bytes]:
    whole, at, columns = CODEC.decompress(row["packed"], row["size"], asbytes=True), 0, []
    for _, dtype in PLACES:
        end = at + row["segments"] * np.dtype(dtype).itemsize
        planes = np.frombuffer(whole[at:end], np.uint8).reshape(-1, row["segments"])
        columns.append(np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype))
        at = end
    return Segments(*columns), whole[at:]


def _by_bucket(held: list[tuple[bytes, np.ndarray, np.ndarray, Segments]]) -> Iterator[dict]:
    """Each bucket's segments of several texts, given their first bytes in these, in one row."""
    if not held:
        return
    texts, goes, first, places = zip(*held)
    before = np.cumsum([0, *map(len, texts)])
    text, goes = b"".join(texts), np.concatenate(goes)
    first = np.concatenate([own + at for own, at in zip(first, before)])
    places = Segments(*(np.concatenate(columns) for columns in zip(*places)))
    ends = first + places.counts + LENGTH - 1
    order = np.argsort(goes, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(goes[order])) + 1) if len(order) else []:
        own = map(text.__getitem__, map(slice, first[part].tolist(), ends[part].tolist()))
        yield _packed(int(goes[part[0]]), places.take(part), b"".join(own))


def _deal(buckets: int, common_bits: bytes):
    schema = pa.schema([("bucket", pa.int32()), ("segments", pa.int32()), ("size", pa.int64()),
                        ("packed", pa.binary()), ("known", pa.bool_())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        common = np.unpackbits(np.frombuffer(common_bits, np.uint8)).astype(bool)
        held, size = [], 0
        for batch in text_slices(batches):
            data, at = text_buffers(batch["text"])
            first, counts, anchors = _segments(data, at, common)
            if not len(first):
                continue
            row = np.searchsorted(at, first, side="right") - 1
            places = Segments(batch["id"].to_numpy()[row], batch["text_hash"].to_numpy()[row],
                              (first - at[row]).astype(np.int32), counts.astype(np.int32))
            hashes = span_hashes(data, first, first + counts + LENGTH - 1, SPACED.codes)
            order = hash_order(hashes)
            heads = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
            lowest = np.minimum.reduceat(places.ids[order], heads)
            known = np.empty(len(first), bool)
            known[order] = places.ids[order] > np.repeat(lowest, np.diff(np.append(heads, len(order))))
            if known.any():
                # Neighbouring segments that are all known are one.
                at_known = np.flatnonzero(known)
                new = np.append(True, (np.diff(at_known) != 1) | (np.diff(row[at_known]) != 0)
                                | (first[at_known[1:]] != (first + counts)[at_known[:-1]]))
                heads = np.flatnonzero(new)
                merged = places.take(at_known[heads])._replace(counts=np.add.reduceat(counts[at_known], heads))
                yield _packed(int(anchors[0] % np.uint64(buckets)), merged, known=True)
            if size + len(data) > PACKED_BYTES:
                yield from _by_bucket(held)
                held, size = [], 0
            goes = (anchors[~known] % np.uint64(buckets)).astype(np.int32)
            held.append((data.tobytes(), goes, first[~known], places.take(~known)))
            size += len(data)
        yield from _by_bucket(held)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for row in rows(batches):
            out.append(row)
            size += len(row["packed"])
            if size > ROWS_BYTES:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    return deal


def common_prefix_groups(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Every node of the tree of common prefixes: first suffix, the one after its last, and length.

    ``common[i]`` is the length that the sorted suffixes i and i + 1 have in common; nodes have
    ``least`` or more.
    """
    open_: list[tuple[int, int]] = []
    for at, length in enumerate([*common, 0], 1):
        first = at - 1
        while open_ and open_[-1][0] > length:
            closed, first = open_.pop()
            yield first, at, closed
        if length >= least and (not open_ or open_[-1][0] < length):
            open_.append((length, first))


def _suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the length that each has in common with the next."""
    width = int((ends - starts).max())
    padded = np.append(data, np.zeros(width, np.uint8))
    rows = np.empty((len(starts), width), np.uint8)
    for first in range(0, len(starts), ROWS):
        part = slice(first, first + ROWS)
        own = padded[starts[part, None] + np.arange(width)] + np.uint8(1)  # UTF-8 has no byte 255
        own[np.arange(width) >= (ends - starts)[part, None]] = 0
        rows[part] = own
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows = rows[order]
    common = np.empty(max(len(rows) - 1, 0), np.int64)
    for first in range(0, len(common), ROWS):
        one, other = rows[first : first + ROWS + 1][:-1], rows[first + 1 : first + ROWS + 1]
        differ = np.column_stack([(one != other) | (one == 0), np.ones(len(one), bool)])
        common[first : first + ROWS] = differ.argmax(axis=1)
    return order, common


def _earlier(places: Segments, data: np.ndarray) -> Segments:
    """The places of all strings that an earlier document has too; counts are their lengths here.

    Equal strings have one hash, so those of a share of all hashes are looked at together. This keeps
    memory low however many strings there are.
    """
    firsts = np.cumsum(places.counts, dtype=np.int64) - places.counts
    sizes = places.counts.astype(np.int64) + LENGTH - 1
    offsets = np.cumsum(sizes) - sizes
    segment = np.repeat(np.arange(len(sizes), dtype=np.int32), places.counts)
    hashes = np.empty(len(segment), np.uint64)
    for first in range(0, len(segment), PIECE):
        own = segment[first : first + PIECE]
        starts = offsets[own] + np.arange(first, first + len(own)) - firsts[own]
        hashes[first : first + PIECE] = span_hashes(data, starts, starts + LENGTH, SPACED.codes)
    parts = np.uint64(-(-len(segment) // STRINGS))
    found = []
    for part in range(int(parts)):
        own = np.flatnonzero(hashes % parts == part) if parts > 1 else np.arange(len(segment))
        found.append(_earlier_of(places, data, offsets, hashes[own], segment[own], own - firsts[segment[own]]))
    return Segments(*(np.concatenate(columns) for columns in zip(*found)))


def _earlier_of(
    places: Segments, data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, segment: np.ndarray, step: np.ndarray
) -> Segments:
    """The same for the strings that start ``step`` bytes into the given segments."""
    nothing = places.take(np.zeros(0, np.int64))
    if not len(segment):
        return nothing
    starts = offsets[segment] + step
    order = hash_order(hashes)
    same = np.diff(hashes[order]) == 0
    shared = np.append(same, False) | np.append(False, same)
    order, head = order[shared], ~np.append(False, same)[shared]
    if not len(order):
        return nothing
    # Of equal strings, look at those in several documents and not all after the same byte. What
    # comes before a segment isn't known here.
    before = np.where(step[order] > 0, data[starts[order] - 1].astype(np.int64), -1)
    ids, heads = places.ids[segment[order]], np.flatnonzero(head)
    lowest, highest = np.minimum.reduceat(ids, heads), np.maximum.reduceat(ids, heads)
    first, last = np.minimum.reduceat(before, heads), np.maximum.reduceat(before, heads)
    wanted = (lowest < highest) & ((first < 0) | (first < last))
    chosen = order[np.repeat(wanted, np.diff(np.append(heads, len(order))))]
    if not len(chosen):
        return nothing

    starts, segment, step = starts[chosen], segment[chosen], step[chosen]
    order, common = _suffix_array(data, starts, offsets[segment] + places.counts[segment] + LENGTH - 1)
    starts, segment, step = starts[order], segment[order], step[order]
    nodes = np.array(list(common_prefix_groups(common.tolist(), LENGTH)), np.int64).reshape(-1, 3)
    ids = places.ids[segment]
    before = np.where(step > 0, data[starts - 1].astype(np.int64), -1)
    bounds = nodes[:, :2].ravel()
    lowest, first, last = (
        how.reduceat(np.append(column, column[-1]), bounds)[::2]
        for how, column in ((np.minimum, ids), (np.minimum, before), (np.maximum, before))
    )
    nodes, lowest = (column[(first < 0) | (first < last)] for column in (nodes, lowest))
    size = nodes[:, 1] - nodes[:, 0]
    node = np.repeat(np.arange(len(nodes)), size)
    member = nodes[node, 0] + np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)
    later = ids[member] > lowest[node]
    member, length = member[later], nodes[node[later], 2]
    # The longest string at each place covers the others.
    by_place = np.lexsort((-length, member))
    new = np.append(True, np.diff(member[by_place]) != 0) if len(member) else by_place.astype(bool)
    member, length = member[by_place[new]], length[by_place[new]]
    found = places.take(segment[member])
    return found._replace(starts=found.starts + step[member], counts=length)


def _match(packed: pa.Table) -> pa.Table:
    parts, texts, found = [], [], []
    for row in packed.to_pylist():
        places, text = _unpacked(row)
        if row["known"]:
            found.append(places._replace(counts=places.counts + LENGTH - 1))
        else:
            parts.append(places)
            texts.append(text)
    if parts:
        places = Segments(*(np.concatenate(columns) for columns in zip(*parts)))
        found.append(_earlier(places, np.frombuffer(b"".join(texts), np.uint8)))
    every = [np.concatenate(columns) for columns in zip(*found)]
    ids, hashes, starts, lengths = (column.astype(np.int64) for column in every)
    return pa.table({"id": ids, "text_hash": hashes, "span": (starts << 32) | lengths})


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in a form that is small to send: their number of bytes, and these compressed."""
    for batch in text_slices(batches):
        data, at = text_buffers(batch["text"])
        text, ends = data.tobytes(), at.tolist()
        packed = [TEXT_CODEC.compress(text[first:end], asbytes=True) for first, end in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["id"], batch["text_hash"], pa.array(np.diff(at)), pa.array(packed, pa.binary())],
            ["doc_id", "id", "text_hash", "n_bytes", "packed"],
        )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of packed texts so that each holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        part = np.cumsum(batch["n_bytes"].to_numpy()) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(first, end - first) for first, end in zip(edges, edges[1:]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        removed, kept = [], []
        for size, packed, spans in zip(batch["n_bytes"].to_pylist(), batch["packed"], batch["spans"]):
            text = TEXT_CODEC.decompress(packed.as_buffer(), size, asbytes=True)
            runs: list[list[int]] = []
            if spans.is_valid and len(spans):
                places = np.sort(spans.values.to_numpy())
                since = places >> 32
                until = np.maximum.accumulate(since + (places & 0xFFFFFFFF))
                heads = np.flatnonzero(np.append(True, since[1:] > until[:-1]))
                runs = np.column_stack([since[heads], until[np.append(heads[1:], len(since)) - 1]]).tolist()
            removed.append([{"since": a, "until": b} for a, b in runs])
            edges = [0, *(x for run in runs for x in run), size]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        spans = pa.list_(pa.struct([("since", pa.int64()), ("until", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_bytes"], pa.array(removed, spans), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_common_strings(documents: DataFrame) -> DataFrame:
    """Cut every byte that lies in a string of 50 bytes which also starts in an earlier document.

    Earlier means with a smaller ``doc_id``; strings are judged on the texts as they come. Returns
    doc_id, n_bytes, the maximal ``removed`` runs (bytes from 0, the end not included) and ``kept``,
    the bytes left, which may begin or end within a character. Null and empty texts have no bytes;
    shorter texts than 50 bytes stay whole. Documents without an id come after all others; among
    themselves, and under one id, documents are neither earlier nor later and cut nothing from each
    other. Other columns are not read.
    """
    doc_id = F.col("doc_id").cast("long")
    # Few bits tell the texts under one id apart; without an id, the hash is all there is.
    text_hash = F.xxhash64("text")
    texts = documents.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(int(NO_ID))).alias("id"),
        F.when(doc_id.isNull(), text_hash).otherwise(text_hash.bitwiseAND(0xFFFFFFFF)).alias("text_hash"), "text",
    )
    most, size = (
        texts.groupBy("id").agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("size"))
        .agg(F.coalesce(F.max("texts"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    )
    if most <= 1:
        # The id alone tells texts apart, and every segment is smaller without a hash.
        texts = texts.withColumn("text_hash", F.lit(0).cast("long"))
    common = np.packbits(_common_cells(texts, size)).tobytes()
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (
        texts.select("id", "text_hash", "text")
        .mapInArrow(_deal(max(partitions, -(-size // BUCKET_BYTES)), common), PACKED)
        .groupBy("bucket").applyInArrow(_match, SPANS)
        .groupBy("id", "text_hash").agg(F.collect_list("span").alias("spans"))
    )
    packed = texts.mapInArrow(_pack_texts, "doc_id long, id long, text_hash long, n_bytes long, packed binary")
    return packed.join(spans, ["id", "text_hash"], "left").select("doc_id", "n_bytes", "packed", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<since:long,until:long>>, kept binary"
    )


def documents_without_common_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of earlier ones are cut, as a digest."""
    return remove_common_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
