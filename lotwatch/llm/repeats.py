"""Removal of passages that a corpus holds more than once.

Every run of 20 words gets a Rabin-Karp hash. Equal runs meet in one hash bucket, where all but the
first are marked, and marked runs of a document merge into the longest intervals to remove.

Runs travel by an anchor, the lowest hash of the eight-word runs inside them. Neighbouring runs
mostly share their anchor, so they travel together and one document and position serve for all of
them. Each task first settles the runs that repeat within its own documents. A passage that a third
of all documents share then reaches its bucket once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.words import SPACED, join_words, span_hashes, text_slices, windows_of, words_of
from lotwatch.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
BUCKET_TEXT_BYTES = 12 << 20
NO_ID = np.iinfo(np.int64).max

PACKED = "bucket int, known boolean, hashes binary, ids binary, texts binary, starts binary, lengths binary"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of every ``width`` values in a row."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        reach += step
    return values


def _pack(bucket: int, known: bool, hashes: np.ndarray, ids: np.ndarray, texts: np.ndarray,
          starts: np.ndarray, breaks: np.ndarray) -> dict:
    """Runs of consecutive windows, each told by its document's id and text hash, first word and length."""
    first = np.flatnonzero(breaks)
    return {
        "bucket": bucket, "known": known, "hashes": hashes.tobytes(),
        "ids": ids[first].tobytes(), "texts": texts[first].tobytes(), "starts": starts[first].astype(np.int32).tobytes(),
        "lengths": np.diff(np.append(first, len(ids))).astype(np.int32).tobytes(),
    }


def _distinct(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sorted by document, without rows that repeat one, which would count as its own copy."""
    batch = batch.sort_by([("id", "ascending"), ("text_hash", "ascending")])
    new = (np.diff(batch["id"].to_numpy()) != 0) | (np.diff(batch["text_hash"].to_numpy()) != 0)
    return batch if new.all() else batch.filter(pa.array(np.append(True, new)))


def _pack_windows(buckets: int):
    schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_())]
                       + [(name, pa.binary()) for name in ("hashes", "ids", "texts", "starts", "lengths")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(text_slices(batches)):
            batch = _distinct(batch)
            words = words_of(batch["text"], SPACED)
            at, hashes = windows_of(words, WINDOW_WORDS)
            if not len(at):
                continue
            every = np.arange(len(words.hashes) - ANCHOR_WORDS + 1)
            anchors = span_hashes(words.hashes, every, every + ANCHOR_WORDS)
            anchors = _lowest(anchors, WINDOW_WORDS - ANCHOR_WORDS + 1)[at]
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))[at]
            ids, texts = batch["id"].to_numpy()[row], batch["text_hash"].to_numpy()[row]
            starts = at - words.offsets[row]
            first = np.zeros(len(at), bool)
            first[np.unique(hashes, return_index=True)[1]] = True

            goes = (anchors % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(goes, kind="stable")
            order = order[first[order]]
            out = []
            for part in np.split(order, np.flatnonzero(np.diff(goes[order])) + 1):
                new = np.append(True, (np.diff(part) != 1) | (np.diff(row[part]) != 0))
                out.append(_pack(goes[part[0]], False, hashes[part], ids[part], texts[part], starts[part], new))
            again = np.flatnonzero(~first)
            if len(again):
                new = np.append(True, (np.diff(again) != 1) | (np.diff(row[again]) != 0))
                spread = int(hashes[again[0]] % np.uint64(buckets))
                out.append(_pack(spread, True, hashes[:0], ids[again], texts[again], starts[again], new))
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return pack


def _repeated(packed: pa.Table) -> pa.Table:
    """Word intervals of a bucket's windows that also start earlier."""
    def column(name: str, dtype: type, known: bool) -> np.ndarray:
        rows = packed.filter(pc.equal(packed["known"], known))
        return np.frombuffer(b"".join(rows[name].to_pylist()), dtype)

    ids, texts, starts, lengths = (
        column(name, dtype, False)
        for name, dtype in (("ids", np.int64), ("texts", np.int64), ("starts", np.int32), ("lengths", np.int32))
    )
    hashes = column("hashes", np.uint64, False)
    run = np.repeat(np.arange(len(ids)), lengths)
    step = np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    by_document = np.lexsort((texts, ids))
    new = (np.diff(ids[by_document]) != 0) | (np.diff(texts[by_document]) != 0)
    document = np.zeros(len(ids), np.int64)
    document[by_document[1:]] = np.cumsum(new)
    rank = (document[run] << 32) + starts[run] + step
    by_hash = np.argsort(hashes, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(hashes[by_hash]) != 0)) if len(run) else run
    again = np.zeros(len(run), bool)
    if len(run):
        lowest = np.minimum.reduceat(rank[by_hash], heads)
        again[by_hash] = rank[by_hash] != np.repeat(lowest, np.diff(np.append(heads, len(run))))
    at = np.flatnonzero(again)
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(run[at]) != 0))) if len(at) else at
    since = starts[run[at[new]]] + step[at[new]]
    until = since + np.diff(np.append(new, len(at))) + WINDOW_WORDS - 1
    seen = column("starts", np.int32, True)
    return pa.table({
        "id": np.concatenate([ids[run[at[new]]], column("ids", np.int64, True)]),
        "text_hash": np.concatenate([texts[run[at[new]]], column("texts", np.int64, True)]),
        "since": np.concatenate([since, seen]).astype(np.int64),
        "until": np.concatenate(
            [until, seen + column("lengths", np.int32, True) + WINDOW_WORDS - 1]
        ).astype(np.int64),
    })


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Word intervals, from ``since`` up to but not with ``until``, that repeat earlier text.

    ``documents`` has the ``id``, ``text_hash`` and ``text`` of each. Returns a row per document with
    any: ``id``, ``text_hash`` and its intervals, which may overlap. Earlier means in a document with a
    smaller id, or text hash where ids are equal, or further up in the same one.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, -(-size // BUCKET_TEXT_BYTES))
    return (
        documents.select("id", "text_hash", "text")
        .mapInArrow(_pack_windows(buckets), PACKED)
        .groupBy("bucket")
        .applyInArrow(_repeated, "id long, text_hash long, since long, until long")
        .groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("since", "until")).alias("intervals"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = words_of(batch["text"], SPACED)
        counts = np.diff(words.offsets)
        intervals = batch["intervals"]
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(intervals).fill_null(0))
        flat = intervals.flatten()
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        for field, change in (("since", 1), ("until", -1)):
            at = np.minimum(flat.field(field).to_numpy(), counts[row]) + words.offsets[row]
            np.add.at(depth, at, change)
        removed = np.cumsum(depth[:-1]) > 0
        gone = np.diff(np.append(0, np.cumsum(removed))[words.offsets])
        edges = np.diff(np.concatenate([[0], removed, [0]]).astype(np.int8))
        inner = words.offsets[1:-1]
        cut = inner[(inner > 0) & (inner < len(removed))]
        both = cut[removed[cut] & removed[cut - 1]]  # an interval ends where its document does
        since = np.sort(np.append(np.flatnonzero(edges == 1), np.unique(both)))
        until = np.sort(np.append(np.flatnonzero(edges == -1), np.unique(both)))
        of = np.searchsorted(words.offsets, since, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(since - words.offsets[of]), pa.array(until - words.offsets[of])],
            ["since", "until"],
        )
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_words": counts,
            "n_removed": gone,
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32), spans
            ),
            "kept_text": join_words(words, ~removed),
        })


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut every word that lies in a run of 20 words which also starts earlier in the corpus.

    Runs are judged on the texts as they come, so of three copies the first stays whole. Returns
    doc_id, n_words, n_removed, the maximal ``removed`` intervals (word numbers from 0, the end not
    included) and ``kept_text``, the words left, joined by one space. Null and empty texts have no
    words and give an empty text; texts under 20 words stay whole. Different texts are different
    documents, also without an id, which come last, or under the same one. Rows that repeat both id and
    text are one document and keep the same words. Other columns are not read.
    """
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(int(NO_ID))).alias("id"),
        F.xxhash64("text").alias("text_hash"), "text",
    )
    marks = repeated_passages(texts)
    return texts.join(marks, ["id", "text_hash"], "left").select("doc_id", "text", "intervals").mapInArrow(
        _cut,
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<since:long,until:long>>, kept_text string",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are cut, as a digest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"),
        F.size("removed").alias("n_intervals"),
    )
