"""Cutting strings of earlier documents, against looking up every string."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lotwatch.llm import common_strings
from lotwatch.llm.common_strings import common_prefix_groups, remove_common_strings
from tests.llm.corpus import documents, odd_documents, sentence


def expected(rows):
    """What is left of each (id, text) once 50-byte strings of smaller ids are gone."""
    first = {}
    for i, text in rows:
        for p in range(len(text) - 49):
            first[text[p : p + 50]] = min(i, first.get(text[p : p + 50], i))
    out = {}
    for i, text in rows:
        cut = [False] * len(text)
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < i:
                cut[p : p + 50] = [True] * 50
        out[i] = bytes(b for b, c in zip(text, cut) if not c)
    return out


def test_what_is_left_equals_a_search_for_every_string(spark):
    rng = random.Random(2)
    shared = [" ".join(sentence(i, 12 + 9 * i)) for i in range(5)]
    texts = ["".join(rng.choice([*shared, "é" * rng.randrange(70), " ".join(sentence(i + 9 * k, 7))]) for k in range(6))
             for i in range(60)]
    texts += [texts[3], texts[3] + "x", "ab" * 400, "ab" * 300 + "c", "x" * 49, "", None]
    rows = remove_common_strings(documents(spark, texts).repartition(5)).collect()
    left = expected([(i, (t or "").encode()) for i, t in enumerate(texts)])
    assert {r.doc_id: bytes(r.kept) for r in rows} == left
    for r in rows:
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
        assert sum(s.until - s.since for s in r.removed) == r.n_bytes - len(r.kept)
        assert all(a.until < b.since for a, b in zip(r.removed, r.removed[1:]))


def test_a_frequent_word_does_not_gather_the_text_around_it(spark):
    rng = random.Random(4)
    made_up = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(20_000)]
    frequent = min(made_up, key=lambda word: common_strings._eights(np.frombuffer(word.encode(), np.uint8))[0])
    text = " ".join(x for word in made_up for x in (word, rng.choice(made_up), frequent))
    common = common_strings._common_cells(documents(spark, [text]), len(text))
    data = np.frombuffer(text.encode(), np.uint8)
    _, counts, anchors = common_strings._segments(data, np.array([0, len(data)]), common)
    _, which = np.unique(anchors, return_inverse=True)
    assert np.bincount(which, counts).max() < 0.01 * len(data)


def test_many_strings_are_compared_in_parts_with_the_same_result(monkeypatch):
    rng = np.random.default_rng(5)
    data = np.tile(rng.integers(97, 123, 90, np.uint8), 6)
    places = common_strings.Segments(np.arange(6), np.arange(6), np.zeros(6, np.int32), np.full(6, 41, np.int32))

    def found():
        out = common_strings._earlier(places, data)
        return {i: (s.min(), (s + c).max()) for i in range(6) if len(s := out.starts[out.ids == i])
                for c in [out.counts[out.ids == i]]}

    whole = found()
    assert whole == {i: (0, 90) for i in range(1, 6)}
    monkeypatch.setattr(common_strings, "STRINGS", 20)
    assert found() == whole


def test_a_task_sends_each_bucket_the_segments_of_all_its_texts_at_once(monkeypatch):
    batches = [
        pa.RecordBatch.from_pydict({"id": [i], "text_hash": [0], "text": [" ".join(sentence(i, 400))]}) for i in range(8)
    ]

    def sent():
        nothing_common = np.packbits(np.zeros(common_strings.CELLS, bool)).tobytes()
        rows = [row for out in common_strings._deal(3, nothing_common)(iter(batches)) for row in out.to_pylist()]
        segments = set()
        for row in rows:
            places, text = common_strings._unpacked(row)
            ends = np.cumsum(places.counts + common_strings.LENGTH - 1).tolist()
            texts = [text[first:end] for first, end in zip([0, *ends], ends)]
            segments.update(zip(places.ids.tolist(), places.starts.tolist(), texts, strict=True))
        return [row["bucket"] for row in rows], segments

    buckets, whole = sent()
    assert sorted(buckets) == [0, 1, 2]
    assert all(batches[i]["text"][0].as_py().encode()[start:].startswith(text) for i, start, text in whole)
    monkeypatch.setattr(common_strings, "PACKED_BYTES", 1)
    monkeypatch.setattr(common_strings, "ROWS_BYTES", 1)
    buckets, parts = sent()
    assert len(buckets) == 24 and parts == whole


def test_odd_and_missing_rows(spark):
    rows = remove_common_strings(odd_documents(spark)).collect()
    assert len(rows) == 9
    left = {(r.doc_id, r.n_bytes, len(r.kept)) for r in rows}
    base = len(" ".join(sentence(1, 60)))
    assert (3, base, base) in left and (None, base + 4, 4) in left and (None, 0, 0) in left
    assert remove_common_strings(odd_documents(spark).where(F.lit(False))).count() == 0


def test_the_tree_has_every_group_of_suffixes_with_a_common_beginning():
    suffixes = sorted("abracadabra abrasive"[i:] for i in range(20))
    common = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
              for a, b in zip(suffixes, suffixes[1:])]
    groups = {(suffixes[first][:length], end - first) for first, end, length in common_prefix_groups(common, 2)}
    assert groups == {("abra", 3), ("bra", 3), ("ra", 3)}
