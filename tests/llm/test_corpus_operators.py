"""Corpus operators against brute-force versions and exact round trips, odd rows included."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lotwatch.llm import token_files
from lotwatch.llm.components import connected_components
from lotwatch.llm.contamination import find_items, words_hit
from lotwatch.llm.language import identify_languages, train_language_model
from lotwatch.llm.mixing import mix_sources, ranked_weights, source_targets, word_count
from lotwatch.llm.near_duplicates import band_shape, near_duplicate_groups
from lotwatch.llm.quality import document_quality, text_statistics, train_quality_rules
from lotwatch.llm.repeats import remove_repeats
from lotwatch.llm.sharding import shard_documents
from lotwatch.llm.token_counts import count_tokens
from lotwatch.llm.token_files import read_token_files, write_token_files
from lotwatch.llm.vector_search import quantised, top_inner_products
from lotwatch.session import new_run_folder
from tests.llm.corpus import documents, odd_documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repeated_runs_are_cut_as_by_brute_force(spark):
    shared = sentence(9, 35)
    texts = [" ".join(sentence(i, 30) + shared * (i % 3) + sentence(i + 50, 12)) for i in range(9)]
    texts += [texts[1], "too short", "", "a  b\n" * 30]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        cut = [False] * len(words)
        for s in range(len(words) - 19):
            if seen.setdefault(tuple(words[s : s + 20]), (i, s)) != (i, s):
                cut[s : s + 20] = [True] * 20
        expected[i] = (len(words), sum(cut), " ".join(w for w, c in zip(words, cut) if not c))
    rows = remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert all(sum(i.until - i.since for i in r.removed) == r.n_removed for r in rows)


def test_only_texts_that_hold_a_repeat_are_cut_where_ids_are_missing_or_repeated(spark):
    shared = sentence(9, 30)
    first, other, clean, same_id = (
        " ".join(sentence(i, 25) + middle + sentence(i + 50, 25))
        for i, middle in enumerate([shared, shared, sentence(60, 30), sentence(61, 30)])
    )
    for ids in [(None, None, None, None), (4, 4, 4, 4), (1, 4, 4, None)]:
        docs = spark.createDataFrame(list(zip(ids, [first, other, clean, same_id])), "doc_id long, text string")
        rows = remove_repeats(docs.repartition(4)).collect()
        assert sorted(r.n_removed for r in rows) == [0, 0, 0, 30]
        assert {clean, same_id} < {r.kept_text for r in rows}


def test_benchmark_windows_are_found_as_by_brute_force(spark):
    items = [" ".join(sentence(i, 14)) for i in range(4)] + ["Kalo, mi!", "", None, "the"]
    texts = [" ".join(sentence(50, 8) + sentence(1, 14)[2:13] + sentence(51, 3)),
             "x KALO mi y the", " ".join(sentence(2, 14)[:9]), " ".join(sentence(i, 14)[0] for i in range(4)), None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_items(documents(spark, texts), benchmark)
    rows = found.select("doc_id", "n_words", words_hit(F.col("hits")).alias("hit"), "hits.item_id").collect()
    assert {r.doc_id: (r.n_words, r.hit, sorted(set(r.item_id))) for r in rows} == {
        0: (22, 11, [1]), 1: (5, 3, [4, 7]), 2: (9, 0, []), 3: (4, 0, []), 4: (0, 0, []),
    }


def test_near_duplicates_form_the_groups_of_the_full_comparison(spark):
    base = sentence(1, 120)
    texts = []
    for i in range(30):
        words = list(base)
        for k in range(i % 6):
            words[(i * 7 + k * 23) % 120] = f"new{i}x{k}"
        texts.append(" ".join(words))
    texts += [" ".join(sentence(i, 40)) for i in range(20, 25)] + ["a b", "A  b", "", None]
    sets = []
    for text in texts:
        w = [x.lower() for x in WORD.findall(text or "")]
        sets.append({tuple(w[s : s + 5]) for s in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))
    }


def test_the_pipeline_drops_copies_that_share_four_fifths(spark, small_dir):
    words = sentence(1, 104)
    near = [*words[:20], "one", *words[21:70], "two", *words[71:]]  # 90 of 110 shingles are common
    apart = [*near[:45], "three", *near[46:]]  # 85 of 115 with the first
    docs = documents(spark, [" ".join(words), " ".join(near)])
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {0, 1}
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir).collect()] == [0]
    docs = documents(spark, [" ".join(words), " ".join(apart)])
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir).count() == 2


def test_texts_without_an_id_of_their_own_are_documents_of_their_own(spark, small_dir):
    a, b, c, d, e = (" ".join(sentence(i, 60)) for i in range(5))
    rows = [(3, a), (9, b), (None, a + " end"), (None, b + " end"), (None, c), (None, c), (None, c + " end"),
            (12, d), (12, e), (15, e + " end"), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).where("n_shingles > 0").collect()}
    assert groups == {(3, 3, True), (9, 9, True), (None, 3, False), (None, 9, False), (None, None, True),
                      (None, None, False), (12, 12, True), (15, 12, False)}
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir).collect()]
    left = [row for row in kept if row[1] not in (c, c + " end")]
    assert sorted(left, key=str) == sorted([(3, a), (9, b), (12, d), (12, e), (None, ""), (None, "")], key=str)
    assert len(kept) == len(left) + 1


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_pairs_right_at_the_limit_share_a_band(percent):
    bands, rows = band_shape(percent)
    assert (1 - (percent / 100) ** rows) ** bands < 1 / 3_000_000


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(60)}


def test_a_mix_keeps_to_its_targets_and_repeats_itself(spark):
    sized = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)), F.least(F.col("id") % 9 + 1, F.lit(3)).cast("int")).alias("source"),
        (F.col("id") % 90 + 1).alias("size"),
    )
    mixed = mix_sources(sized, ranked_weights(sized))
    first = sorted(mixed.collect(), key=lambda r: r.doc_id)
    assert len(first) == 3000 and max(r.copies for r in first) <= 3
    taken, target = defaultdict(int), {}
    for r in first:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 90 for s in target)
    assert first == sorted(mix_sources(sized, ranked_weights(sized)).collect(), key=lambda r: r.doc_id)


def test_long_documents_keep_small_sources_near_their_targets(spark):
    rows = [(i, "a", 5000 if i == 0 else i % 9 + 1) for i in range(900)]
    rows += [(1000 + i, "b", 900 + i if i < 4 else 20 - i % 3) for i in range(300)]
    rows += [(2000, "c", 700), (3000, None, 0), (3001, None, 40), (3001, None, 40)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for seed in range(4):
        taken, target = defaultdict(int), {}
        mixed = mix_sources(sized, ranked_weights(sized), seed=seed).collect()
        assert sorted((r.doc_id, r.source or "", r.size) for r in mixed) == sorted((i, s or "", n) for i, s, n in rows)
        for r in mixed:
            assert 0 <= r.copies <= 3
            taken[r.source] += r.copies * r.size
            target[r.source] = r.target
        # A source of one document can only come as near as half of it.
        assert all(abs(taken[s] - target[s]) <= {"a": 9, "b": 20, "c": 350, None: 40}[s] for s in target)


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 60, 2.0), ("c", 30, 1.0)],
                                    "source string, source_size long, weight double")
    targets = {r.source: r.target for r in source_targets(sources).collect()}
    assert targets == {"a": 30.0, "b": pytest.approx(140 / 3), "c": pytest.approx(70 / 3)}


def test_shards_are_even_and_few_rows_move_to_a_new_one(spark):
    docs = documents(spark, [str(i) for i in range(2000)])
    before = {r.doc_id: r.shard for r in shard_documents(docs, 8).collect()}
    rows = shard_documents(docs, 9).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [222] * 7 + [223] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(before[r.doc_id] != r.shard for r in rows) < 2000 * 0.4


def test_piece_counts_equal_greedy_matching(spark):
    vocabulary = frozenset([b" ka", b" kal", b"lo", b"lomi", b"omi", b" kalom", b"mine"])
    texts = [" ".join(sentence(i, 20)) for i in range(5)] + ["kalomine kalom", "", None]

    def pieces(word):
        count = 0
        while word:
            word = word[next((n for n in range(len(word), 1, -1) if word[:n] in vocabulary), 1):]
            count += 1
        return count

    rows = count_tokens(documents(spark, texts), vocabulary).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {
        i: sum(pieces(b" " + w.encode()) for w in WORD.findall(t or "")) for i, t in enumerate(texts)
    }


def test_token_files_give_back_what_whole_texts_encode_to(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello  world, it's\n\n 12 <|endoftext|> é   x", "", None, "!\x1c? a", " lead trail  "]
    folder = new_run_folder(spark, "token-test")
    parts = write_token_files(documents(spark, texts), folder, path)
    rows = sorted(read_token_files(parts, folder).collect())
    tokenizer, at = Tokenizer.from_file(path), 0
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.start == at and np.frombuffer(row.ids, "<u4").tolist() == ids
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_a_word_is_encoded_once_whatever_mark_follows(monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = token_files.Encoder(tokenizer.to_str(), "<u2")
    encoder.encode(pa.array([f" word{mark}" for mark in ["", ".", ",", "!", "?!", "'s"]]))
    assert sorted(encoder.units) == [" word", "!", "'s", ",", ".", "?!"]

    # Made-up texts of pieces that patterns may split in unexpected places.
    pieces = [*" \n\t\x1c\x85\xa0\u2003\u3000aéñß×÷,.'<|>1²Ⅷ”中か\u0301", "  ", "'s", "'t", "<|endoftext|>", "the"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)] + [None]
    monkeypatch.setattr(token_files, "CACHE_UNITS", 1000)
    for first in range(0, len(texts), 500):
        own = texts[first : first + 500]
        for text, ids in zip(own, encoder.encode(pa.array(own)), strict=True):
            assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, [float("inf")] * 6)]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_inner_products(table, table.where("vec_id % 50 = 0")).collect()
    whole = np.floor(vectors * 256).astype(int)
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [
            (i, scores[i]) for i in order
        ]
    assert top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_queries_reach_the_index_without_passing_through_the_driver(spark):
    table = quantised(spark.range(600).selectExpr("id as vec_id", "array(id % 7, id % 5, 1) as embedding"))
    found = top_inner_products(table, table)
    assert len(found.collect()) == 3000
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan.split("Initial Plan")[0]


def test_languages_and_quality_of_held_out_documents(spark, small_dir, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = train_language_model(docs.where("doc_id % 2 = 0"))
    found = identify_languages(docs.where("doc_id % 2 = 1"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    scored = document_quality(spark, f"{data_root}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")))
    assert right.first()[0] > 0.9


def test_a_language_of_many_copies_is_learned_from_its_other_texts(spark):
    text = F.when(F.col("id") < 50_000, "one text").otherwise(F.concat(F.lit("text "), F.col("id").cast("string")))
    labelled = spark.range(50_040).select(text.alias("text"), F.lit("da").alias("lang")).union(
        spark.range(40).select(F.concat(F.lit("tekst "), F.col("id").cast("string")), F.lit("nl"))
    )
    assert train_language_model(labelled, per_language=10).languages == ["da", "nl"]


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_and_missing_rows(spark, small_dir, rows):
    docs = odd_documents(spark) if rows == "odd" else odd_documents(spark).limit(0)
    count = docs.count()
    benchmark = spark.createDataFrame([(None, "kalomi kalomi"), (1, None)], "item_id long, text string")
    assert remove_repeats(docs).agg(F.count("*")).first()[0] == count
    assert find_items(docs, benchmark).count() == count
    assert near_duplicate_groups(docs).count() == count
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    assert mix_sources(sized, ranked_weights(docs)).count() == count
    assert shard_documents(docs, 4).count() == count
    assert count_tokens(docs, frozenset()).count() == count
    assert text_statistics(docs).count() == count
    assert identify_languages(docs, train_language_model(docs)).count() == count
    nothing = text_statistics(docs).withColumn("quality", F.lit(None).cast("int"))
    assert nothing.select(train_quality_rules(nothing).alias("score")).where("score = 0.5").count() == count
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == odd_documents(spark).columns
        docs = docs.checkpoint()
    assert corpus_pipeline.assign_shards(spark, docs, small_dir).count() == docs.count()


def test_repeated_rows_keep_their_text(spark):
    rows = remove_repeats(odd_documents(spark)).where("doc_id = 3").collect()
    assert [r.n_removed for r in rows] == [0, 0]
