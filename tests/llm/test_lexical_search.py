"""Ranked word search against scoring every document."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from lotwatch.llm import lexical_search
from lotwatch.llm.lexical_search import build_word_index, pack_bits, search_words, unpack_bits
from lotwatch.session import new_run_folder
from tests.llm.corpus import documents, odd_documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(texts, items, k):
    """The best k (score, document) of every item, all documents scored."""
    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(1 for c in counts if c), sum(c.total() for c in counts)
    holding = Counter(t for c in counts for t in c)
    out = {}
    for item, text in items:
        scores = defaultdict(int)
        for term in set(terms(text)) & set(holding):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
            for doc, c in enumerate(counts):
                if c[term]:
                    length = 50 + 50 * c.total() * n // total
                    scores[doc] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * length))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:k]
        out |= {(item, rank): (doc, -s) for rank, (s, doc) in enumerate(best, 1)}
    return out


def test_best_documents_are_those_of_a_full_scoring(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = sorted({w for i in range(40) for w in sentence(i, 20)})
    texts = [" ".join(vocabulary[min(int(rng.paretovariate(0.5)), len(vocabulary)) - 1]
                      for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [texts[5]] * 30 + ["Kalomi-KALOMI é9", "", None]
    items = [(i, " ".join(rng.sample(vocabulary, 12))) for i in range(8)]
    items += [(8, "kalomi é9 é9"), (9, ""), (10, None), (11, "nowhere"), (12, texts[5])]
    docs = documents(spark, texts).repartition(3)
    index = build_word_index(docs, new_run_folder(spark, "index"))
    found = search_words(index, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found} == ranked(texts, items, 7)

    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 200)
    again = search_words(index, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert sorted(again) == sorted(found)


def test_odd_and_missing_rows(spark):
    index = build_word_index(odd_documents(spark), new_run_folder(spark, "index"))
    items = spark.createDataFrame(
        [(1, "kalomi", "x"), (1, "kurz", "x"), (None, "kurz", "x"), (2, None, "x")],
        "item_id long, text string, score string",
    )
    rows = search_words(index, items).collect()
    assert {(r.item_id, r.doc_id) for r in rows} == {(1, 7), (1, 8), (None, 8)}
    assert search_words(index, items.where("item_id > 5")).count() == 0
    empty = build_word_index(odd_documents(spark).where(F.lit(False)), new_run_folder(spark, "index"))
    assert search_words(empty, items).count() == 0


def test_bits_come_back_as_packed():
    rng = np.random.default_rng(1)
    widths = rng.integers(0, 58, 5000)
    values = rng.integers(0, 1 << 57, 5000) & ((1 << widths) - 1)
    packed, at = pack_bits(values, widths)
    assert (unpack_bits(packed, at, widths) == values).all()
