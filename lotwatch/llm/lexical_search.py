"""Ranked search by words with Block-Max MaxScore.

The index has a row per shard of documents. Its posting lists are cut into blocks of 128, packed bit
by bit, and each block keeps the highest term count and the shortest document in it. These two bound
every score in the block for any state of the corpus, so shards can be added without touching others.

A query reads the lists that can score highest first. Once the lists left can't lift a new document
into the best k, only documents already seen matter. For those, the bounds of the blocks they lie in
reject most before anything of the other lists is unpacked. A task keeps its best k per query from
shard to shard, and the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.llm.words import ALPHANUMERIC_LOWER, hash_order, text_slices, words_of
from lotwatch.session import new_run_folder
from lotwatch.sources.tables import read_table

TOP = 50
BLOCK = 128
SHARD_BYTES = 32 << 20
SHARD_DOCUMENTS = 1 << 16
QUERY_BLOCK_BYTES = 8 << 20
PACKED_AT_ONCE = 1 << 17
NO_ID = np.iinfo(np.int64).max

# Columns of an index row and the numbers packed in each. ``lists`` has the first block of each
# term's list, ``starts`` the first posting of each block, ``bases`` its first document.
ARRAYS = {
    "documents": "<i8", "sizes": "<i8", "terms": "<u8", "lists": "<i4", "starts": "<i4", "bases": "<i4",
    "top_counts": "<i4", "least_sizes": "<i4", "document_bits": "u1", "document_at": "<i4",
    "count_bits": "u1", "count_at": "<i4", "packed_documents": "u1", "packed_counts": "u1",
}
INDEX = ", ".join(f"{name} binary" for name in ARRAYS) + ", texts long, words long"


def pack_bits(values: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of up to 57 bits, each in its own number of bits, and the bit at which each starts.

    Neighbours of equal width stay neighbours.
    """
    out, at, size = [], np.zeros(len(values), np.int64), 0
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        at[own] = 8 * size + np.arange(len(own)) * int(width)
        for first in range(0, len(own), PACKED_AT_ONCE):
            wide = values[own[first : first + PACKED_AT_ONCE]].astype("<u8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(wide, axis=1, count=int(width), bitorder="little")
            out.append(np.packbits(bits.ravel(), bitorder="little"))
            size += len(out[-1])
    return np.concatenate([*out, np.zeros(8, np.uint8)]), at


def unpack_bits(packed: np.ndarray, at: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The values that start at these bits."""
    every = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))
    mask = (np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1)
    return ((every[at >> 3] >> (at & 7).astype(np.uint64)) & mask).astype(np.int64)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values + 1.0)).astype(np.uint8)


class Postings(NamedTuple):
    """Term, document and count of a slice of documents, and the documents' ids and sizes."""

    terms: np.ndarray
    documents: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray


def _postings(batch: pa.RecordBatch) -> Postings:
    words = words_of(batch["text"], ALPHANUMERIC_LOWER)
    sizes = np.diff(words.offsets)
    row = np.repeat(np.arange(batch.num_rows), sizes)
    order = hash_order(words.hashes)
    terms, row = words.hashes[order], row[order]
    new = np.flatnonzero(np.append(True, (np.diff(terms) != 0) | (np.diff(row) != 0))) if len(row) else row
    return Postings(terms[new], row[new], np.diff(np.append(new, len(row))), batch["doc_id"].to_numpy(), sizes)


def _index_row(parts: list[Postings]) -> dict:
    """One shard's index. Documents are numbered in ascending order of their ids."""
    ids, sizes = np.concatenate([p.ids for p in parts]), np.concatenate([p.sizes for p in parts])
    before = np.cumsum([0, *[len(p.ids) for p in parts]])
    by_id = np.argsort(ids, kind="stable")
    number = np.empty(len(ids), np.int64)
    number[by_id] = np.arange(len(ids))
    sizes = sizes[by_id]
    terms = np.concatenate([p.terms for p in parts])
    documents = number[np.concatenate([p.documents + b for p, b in zip(parts, before)])]
    order = np.argsort(documents.astype("u2" if len(ids) <= 1 << 16 else "u8"), kind="stable")
    order = order[hash_order(terms[order])]
    terms, documents = terms[order], documents[order]
    counts = np.concatenate([p.counts for p in parts])[order]

    heads = np.flatnonzero(np.append(True, np.diff(terms) != 0)) if len(terms) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(heads, len(terms)))
    blocks = -(-lengths // BLOCK)
    lists = np.append(0, np.cumsum(blocks))
    starts = np.repeat(heads, blocks) + BLOCK * (np.arange(lists[-1]) - np.repeat(lists[:-1], blocks))
    held = np.diff(np.append(starts, len(terms)))
    bases = documents[starts]
    last = documents[starts + held - 1]
    top = np.maximum.reduceat(counts, starts) if len(starts) else counts
    document_bits, count_bits = _bit_length(last - bases), _bit_length(top - 1)
    packed_documents, document_at = pack_bits(documents - np.repeat(bases, held), np.repeat(document_bits, held))
    packed_counts, count_at = pack_bits(counts - 1, np.repeat(count_bits, held))
    arrays = {
        "documents": ids[by_id], "sizes": sizes, "terms": terms[heads], "lists": lists,
        "starts": np.append(starts, len(terms)), "bases": bases, "top_counts": top,
        "least_sizes": np.minimum.reduceat(sizes[documents], starts) if len(starts) else counts,
        "document_bits": document_bits, "document_at": document_at[starts],
        "count_bits": count_bits, "count_at": count_at[starts],
        "packed_documents": packed_documents, "packed_counts": packed_counts,
    }
    row = {name: arrays[name].astype(dtype).tobytes() for name, dtype in ARRAYS.items()}
    return row | {"texts": int((sizes > 0).sum()), "words": int(sizes.sum())}


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.binary()) for name in ARRAYS] + [("texts", pa.int64()), ("words", pa.int64())])
    parts, size, rows = [], 0, 0
    for batch in text_slices(batches):
        if parts and (size + batch["text"].nbytes > SHARD_BYTES or rows + batch.num_rows > SHARD_DOCUMENTS):
            yield pa.RecordBatch.from_pylist([_index_row(parts)], schema)
            parts, size, rows = [], 0, 0
        parts.append(_postings(batch))
        size, rows = size + batch["text"].nbytes, rows + batch.num_rows
    if parts:
        yield pa.RecordBatch.from_pylist([_index_row(parts)], schema)


def build_word_index(documents: DataFrame, folder: str) -> DataFrame:
    """Index the ``doc_id`` and whole ``text`` of all documents in a new folder, a row per shard.

    Null and empty texts have no terms. Rows that repeat an id are documents of their own. Other
    columns are not read.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id")
    documents.select(ids, "text").mapInArrow(_build, INDEX).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


class Corpus(NamedTuple):
    """Documents that have a term, and all their terms with repeats."""

    texts: int
    words: int


class Shard:
    """An index row, ready to be searched."""

    def __init__(self, row: dict, corpus: Corpus):
        self.of = {name: np.frombuffer(row[name], dtype) for name, dtype in ARRAYS.items()}
        self.of |= {name: self.of[name].astype(np.int64) for name, dtype in ARRAYS.items() if dtype == "<i4"}
        self.lengths = self._relative(self.of["sizes"], corpus)
        self.block_bounds = self._impact(self.of["top_counts"], self._relative(self.of["least_sizes"], corpus))
        lists = self.of["lists"]
        self.bounds = np.maximum.reduceat(self.block_bounds, lists[:-1]) if len(lists) > 1 else lists[:0]
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _relative(sizes: np.ndarray, corpus: Corpus) -> np.ndarray:
        """Length against the average, in percent, half of it fixed."""
        return 50 + 50 * sizes * corpus.texts // max(corpus.words, 1)

    @staticmethod
    def _impact(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight: grows with its count, less in long texts."""
        return 1_000_000_000 * counts // (1000 * counts + 20 * lengths)

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms the shard has, and their lists."""
        own = self.of["terms"]
        if not len(own):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
        found = np.flatnonzero(own[at] == terms)
        return found, at[found]

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in these blocks and their impacts."""
        of, first = self.of, self.of["starts"][blocks]
        held = self.of["starts"][blocks + 1] - first
        block = np.repeat(blocks, held)
        step = np.arange(len(block)) - np.repeat(np.cumsum(held) - held, held)
        documents, counts = (
            unpack_bits(of[f"packed_{name}s"], of[f"{name}_at"][block] + step * of[f"{name}_bits"][block],
                        of[f"{name}_bits"][block])
            for name in ("document", "count")
        )
        documents += of["bases"][block]
        return documents, self._impact(counts + 1, self.lengths[documents])

    def unpack_list(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.read:
            self.read[number] = self.unpack(np.arange(*self.of["lists"][number : number + 2]))
        return self.read[number]

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the k highest scores of at least ``least``, and their scores.

        Equal scores go to the lower document numbers.
        """
        found, lists = self.find(terms)
        weights = weights[found]
        bounds = weights * self.bounds[lists]
        order = np.argsort(-bounds, kind="stable")
        lists, weights, bounds = lists[order], weights[order], bounds[order]
        left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        scores = np.zeros(len(self.lengths), np.int64)
        essential = 0
        while essential < len(lists) and left[essential] >= least:
            documents, impacts = self.unpack_list(int(lists[essential]))
            scores[documents] += weights[essential] * impacts
            essential += 1
            if len(scores) > k and left[essential] < scores.max():
                least = max(least, int(np.partition(scores, -k)[-k]))
        documents = np.flatnonzero(scores + left[essential] >= max(least, 1))
        documents = documents[scores[documents] > 0]
        scores = scores[documents]

        # Which block of each list left could hold each candidate, and what it could add there.
        blocks = np.empty((len(lists) - essential, len(documents)), np.int64)
        could_add = np.zeros_like(blocks)
        for i, number in enumerate(lists[essential:]):
            first, end = self.of["lists"][number : number + 2]
            blocks[i] = first + np.searchsorted(self.of["bases"][first:end], documents, side="right") - 1
            could_add[i] = np.where(blocks[i] < first, 0, weights[essential + i] * self.block_bounds[blocks[i]])
        for i in range(len(blocks)):
            open_ = scores + could_add[i:].sum(axis=0) >= least
            documents, scores = documents[open_], scores[open_]
            blocks, could_add = blocks[:, open_], could_add[:, open_]
            held, impacts = self.unpack(np.unique(blocks[i][could_add[i] > 0]))
            if len(held):
                at = np.minimum(np.searchsorted(held, documents), len(held) - 1)
                scores += np.where(held[at] == documents, weights[essential + i] * impacts[at], 0)
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        best = np.lexsort((documents, -scores))[:k]
        best = best[scores[best] >= max(least, 1)]
        return documents[best], scores[best]


def _search(queries: list[tuple], corpus: Corpus, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(queries)
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            shard = Shard(row, corpus)
            for number, (_, terms, weights) in enumerate(queries):
                ids, scores = best[number]
                documents, new = shard.top(terms, weights, k, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = np.append(ids, shard.of["documents"][documents]), np.append(scores, new)
                order = np.lexsort((ids, -scores))[:k]
                best[number] = ids[order], scores[order]
        for (item, _, _), (ids, scores) in zip(queries, best, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "id", "score"]
            )

    return search


def _count_documents(wanted: np.ndarray):
    """How many documents of each shard hold each of the wanted terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            terms, lists, starts = (np.frombuffer(row[name], ARRAYS[name]) for name in ("terms", "lists", "starts"))
            if len(terms):
                at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                total += np.where(terms[at] == wanted, starts[lists[at + 1]] - starts[lists[at]], 0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": seen, "documents": total[seen]})

    return count


def _weighed(items: pa.Table, index: DataFrame, corpus: Corpus) -> list[tuple]:
    """Each item's id with its distinct terms and their weights, higher for rarer terms."""
    words = words_of(items["text"].combine_chunks(), ALPHANUMERIC_LOWER)
    every = np.unique(words.hashes)
    counted = index.select("terms", "lists", "starts").mapInArrow(
        _count_documents(every), "term long, documents long"
    ).groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    holding = np.zeros(len(every), np.int64)
    holding[counted["term"].to_numpy()] = counted["documents"].to_numpy()
    weights = np.array([floor(1000 * log((2 * corpus.texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    row = np.repeat(np.arange(len(items)), np.diff(words.offsets))
    found, first = np.unique(np.array(items["item_id"].to_pylist(), object).astype(str), return_inverse=True)
    ids = dict(zip(first.tolist(), items["item_id"].to_pylist()))
    term = np.searchsorted(every, words.hashes)
    out = []
    for item in range(len(found)):
        own = np.unique(term[first[row] == item])
        own = own[(holding[own] > 0) & (weights[own] > 0)]
        out.append((ids[item], every[own], weights[own]))
    return out


def search_words(index: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The k documents that score highest for each item's words.

    ``items`` has ``item_id`` and ``text``; rows that share an id, or have none, ask together. Terms
    are runs of letters, digits and non-ASCII characters, A-Z in lower case. Returns item_id, rank
    (from 1), doc_id and score, equal scores by ascending doc_id, missing ids last. Documents without
    a term of the item aren't there, so an item without words has no rows.

    Items go to all tasks in blocks of about 8 MB of text, or one longer item. The index is read
    twice for each block.
    """
    corpus = Corpus(*(n or 0 for n in index.agg(F.sum("texts"), F.sum("words")).first()))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // QUERY_BLOCK_BYTES))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        queries = _weighed(part.select(F.col("item_id").cast("long"), "text").toArrow(), index, corpus)
        best = index.mapInArrow(_search(queries, corpus, k), "item_id long, id long, score long")
        found = best if found is None else found.union(best)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("id", F.lit(int(NO_ID))).alias("doc_id"), "score"
    )


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = build_word_index(read_table(spark, tables_dir, "documents"), new_run_folder(spark, "word-index"))
    return search_words(index, read_table(spark, tables_dir, "benchmark"))
