"""Finding benchmark items in a corpus by a prefix-filtered set join.

A benchmark item is looked for window by window, 10 words each. A document holds a window only if it
holds all its shingles, so looking up the window's rarest shingle is enough: that is the prefix a
containment of 100% needs. Shingles are ordered by how often the corpus has them. Where a document
has a prefix shingle, its position gives the one place where the window could start; the place must
lie within the document, and then the words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.words import ALPHANUMERIC_LOWER, Words, span_hashes, text_slices, words_of
from lotwatch.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 32 << 20


class Windows(NamedTuple):
    """Windows of a block of items: the item and words of each, and its shingle to look up."""

    items: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from every word on; the last few words have none."""
    at = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, at, at + size)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item row, first word and length of each window; a shorter item is one window."""
    counts = np.diff(words.offsets)
    number = np.where(counts > 0, np.maximum(counts - WINDOW_WORDS + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), number)
    step = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    return row, words.offsets[row] + step, np.minimum(counts, WINDOW_WORDS)[row]


def _window_shingles(words: Words, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
    """Every shingle of every window: the windows' numbers, the offset within them, the hashes."""
    for size in range(1, SHINGLE_WORDS + 1):
        hashes = _shingles(words.hashes, size)
        fits = np.flatnonzero(np.minimum(lengths, SHINGLE_WORDS) == size)
        for offset in range(WINDOW_WORDS - size + 1):
            has = fits[offset + size <= lengths[fits]]
            yield has, offset, hashes[starts[has] + offset]


def _count_shingles(wanted: np.ndarray):
    """Count the wanted shingles, sorted by hash, in the documents of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in text_slices(batches):
            words = words_of(batch["text"], ALPHANUMERIC_LOWER)
            for size in range(1, SHINGLE_WORDS + 1):
                found, at = _lookup(wanted, _shingles(words.hashes, size))
                total += np.bincount(at, minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"shingle": seen, "times": total[seen]})

    return count


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values that a sorted table has, and their first places in the table."""
    if not len(table) or not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = (table & np.uint64(0xFFFFF)).astype(np.int64)
    maybe = np.zeros(1 << 20, bool)
    maybe[low] = True
    found = np.flatnonzero(maybe[(values & np.uint64(0xFFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(table, values[found]), len(table) - 1)
    same = table[at] == values[found]
    return found[same], at[same]


def _index(documents: DataFrame, items: pa.Table) -> Windows:
    """Windows of the items, sorted by their rarest shingle."""
    words = words_of(items["text"].combine_chunks(), ALPHANUMERIC_LOWER)
    row, starts, lengths = _windows(words)
    every = list(_window_shingles(words, starts, lengths))
    wanted = np.unique(np.concatenate([hashes for _, _, hashes in every]))
    counted = (
        documents.select("text").mapInArrow(_count_shingles(wanted), "shingle long, times long")
        .groupBy("shingle").agg(F.sum("times").alias("times")).toArrow()
    )
    times = np.zeros(len(wanted), np.int64)
    times[counted["shingle"].to_numpy()] = counted["times"].to_numpy()
    rarest = np.full(len(row), np.iinfo(np.int64).max)
    offsets, shingles = np.zeros(len(row), np.int64), np.zeros(len(row), np.uint64)
    for has, offset, hashes in every:
        rarity = times[np.searchsorted(wanted, hashes)]
        better = rarity < rarest[has]
        rarest[has[better]] = rarity[better]
        offsets[has[better]] = offset
        shingles[has[better]] = hashes[better]
    order = np.flatnonzero(rarest > 0)  # what the corpus lacks needs no look-up
    order = order[np.argsort(shingles[order], kind="stable")]
    ids = np.array(items["item_id"].to_pylist(), object)
    return Windows(ids[row[order]], words.hashes, starts[order], lengths[order], offsets[order],
                   shingles[order])


def _occurrences(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and window of every occurrence."""
    row_of = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for size in range(1, SHINGLE_WORDS + 1):
        position, first = _lookup(windows.shingles, _shingles(words.hashes, size))
        last = np.searchsorted(windows.shingles, windows.shingles[first], side="right")
        each = np.repeat(np.arange(len(position)), last - first)
        step = np.arange(len(each)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        window = first[each] + step
        start = position[each] - windows.offsets[window]
        end = start + windows.lengths[window]
        fits = np.flatnonzero((start >= 0) & (end <= len(row_of))
                              & (np.minimum(windows.lengths[window], SHINGLE_WORDS) == size))
        fits = fits[row_of[start[fits]] == row_of[end[fits] - 1]]
        for k in range(WINDOW_WORDS):
            a, b = start[fits], window[fits]
            short = windows.lengths[b] <= k
            mine = words.hashes[np.where(short, 0, a + k)]
            fits = fits[short | (mine == windows.words[np.where(short, 0, windows.starts[b] + k)])]
        found.append((start[fits], window[fits]))
    start = np.concatenate([a for a, _ in found])
    window = np.concatenate([b for _, b in found])
    return row_of[start], start, window


def _mark(windows: Windows, schema: pa.Schema):
    """Add the windows' occurrences to the ``hits`` of each document."""
    hit_type = schema.field("hits").type

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch["text"], ALPHANUMERIC_LOWER)
            row, start, window = _occurrences(words, windows)
            hits: list[list] = batch["hits"].to_pylist()
            begin = start - words.offsets[row]
            for r, since, until, item in zip(
                row.tolist(), begin.tolist(), (begin + windows.lengths[window]).tolist(),
                windows.items[window].tolist(), strict=True,
            ):
                hits[r].append({"since": since, "until": until, "item_id": item})
            columns = {name: batch[name] for name in schema.names}
            columns["n_words"] = pa.array(np.diff(words.offsets))
            columns["hits"] = pa.array(hits, hit_type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=schema)

    return mark


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``hits`` to documents: where windows of benchmark items occur.

    A hit has the words ``since`` up to but not with ``until`` (from 0) and the ``item_id``. Words
    are runs of letters, digits and non-ASCII characters, A-Z in lower case. An item of fewer than
    10 words is one window. Null and empty texts, in either table, have no words and no hits. Items
    that share an id, or have none, are told apart by nothing else. Columns of ``documents`` named
    n_words or hits are replaced, all others pass through.

    Items are sent to all tasks in blocks of at most 32 MB of text, or one longer item. The
    documents go through as many steps as there are blocks, without a shuffle.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    no_hits = F.expr("cast(array() as array<struct<since:int,until:int,item_id:bigint>>)")
    marked = documents.drop("n_words", "hits").withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": no_hits}
    )
    schema = marked.schema
    for block in range(max(blocks, 1)):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))) == block
        items = benchmark.select(F.col("item_id").cast("long"), "text").where(part).toArrow()
        windows = _index(documents, items)
        marked = marked.mapInArrow(_mark(windows, to_arrow_schema(schema)), schema)
    return marked


def words_hit(hits: Column) -> Column:
    """Number of words that lie in any hit."""
    zero = F.lit(0)
    start = F.struct(zero.alias("end"), zero.alias("total"))

    def add(seen: Column, hit: Column) -> Column:
        new = F.greatest(zero, hit["until"] - F.greatest(hit["since"], seen["end"]))
        return F.struct(
            F.greatest(seen["end"], hit["until"]).alias("end"), (seen["total"] + new).alias("total")
        )

    return F.aggregate(F.array_sort(hits), start, add)["total"].cast("long")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    found = find_items(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"),
    )
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", words_hit(F.col("hits")).alias("n_hit"),
                        items.alias("items")).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
