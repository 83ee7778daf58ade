"""Counting word pieces without building them.

Greedy word pieces take the longest vocabulary entry at each point of a word. The vocabulary is a
trie, and each node knows where matching goes on when the next byte doesn't fit, and how many pieces
are complete by then. These failure links are worked into one table of transitions, so a word takes
one step for each byte, with no second look at any. All words of a batch step together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.words import SPACED, text_slices, words_of
from lotwatch.sources.tables import read_table


class Automaton(NamedTuple):
    """Transitions of the trie: next node and completed pieces, by node and byte."""

    next_node: np.ndarray
    pieces: np.ndarray
    at_end: np.ndarray


@lru_cache(maxsize=2)
def build_automaton(vocabulary: frozenset[bytes]) -> Automaton:
    """Automaton of a vocabulary; bytes that it lacks count as entries of their own."""
    entries = vocabulary | {bytes([b]) for b in range(256)}
    children: list[dict[int, int]] = [{}]
    ends = [False]
    for entry in entries:
        node = 0
        for byte in entry:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(False)
            node = children[node][byte]
        ends[node] = True

    next_node = np.zeros((len(children), 256), np.int32)
    pieces = np.zeros((len(children), 256), np.uint16)
    at_end = np.zeros(len(children), np.int64)
    next_node[0, list(children[0])] = list(children[0].values())
    # (node, node where matching goes on, pieces complete by then), parents first
    level = [(child, 0, 1) for child in children[0].values()]
    while level:
        below = []
        for node, link, popped in level:
            next_node[node] = next_node[link]
            pieces[node] = pieces[link] + popped
            at_end[node] = at_end[link] + popped
            for byte, child in children[node].items():
                if ends[child]:
                    below.append((child, 0, 1))
                else:
                    below.append((child, int(next_node[node, byte]), int(pieces[node, byte])))
            own = list(children[node])
            next_node[node, own] = list(children[node].values())
            pieces[node, own] = 0
        level = below
    return Automaton(next_node, pieces, at_end)


def count_pieces(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 prefix: bytes = b"") -> np.ndarray:
    """Pieces of every word ``data[start:end]``, each with ``prefix`` put before it."""
    order = np.argsort(starts - ends, kind="stable")
    at, lengths = starts[order], (ends - starts)[order]
    node, count = 0, 0
    for byte in prefix:
        count += int(automaton.pieces[node, byte])
        node = int(automaton.next_node[node, byte])
    nodes, counts = np.full(len(at), node, np.int32), np.full(len(at), count, np.int64)
    longer = len(at) - np.cumsum(np.bincount(lengths)) if len(at) else lengths
    for step, active in enumerate(longer[:-1].tolist() if len(at) else []):
        byte = data[at[:active] + step]
        now = nodes[:active]
        counts[:active] += automaton.pieces[now, byte]
        nodes[:active] = automaton.next_node[now, byte]
    out = np.empty(len(at), np.int64)
    out[order] = counts + automaton.at_end[nodes]
    return out


def _count(vocabulary: frozenset[bytes], prefix: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(vocabulary)
        for batch in text_slices(batches):
            words = words_of(batch["text"], SPACED)
            pieces = count_pieces(automaton, words.data, words.starts, words.ends, prefix)
            total = np.append(0, np.cumsum(pieces))[words.offsets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": np.diff(words.offsets), "n_tokens": np.diff(total),
            })

    return count


def read_vocabulary(path: str) -> frozenset[bytes]:
    """Entries of a rank file: one per line, in base 64, before its rank."""
    with open(path, "rb") as lines:
        return frozenset(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def count_tokens(documents: DataFrame, vocabulary: frozenset[bytes], prefix: bytes = b" ") -> DataFrame:
    """Number of greedy word pieces of every text: doc_id, n_words, n_tokens.

    Words lie between white space and are matched with ``prefix`` before them, as vocabularies mark
    the start of a word with a space. Null and empty texts have no words and no pieces. Every row is
    counted by itself, also where rows repeat. Other columns are not read.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _count(vocabulary, prefix), "doc_id long, n_words long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pieces of every document under a public byte-level vocabulary of 50,000 entries."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
