"""Language identification in two steps: the language's family, then the language within it.

Both steps use linear support vector machines on byte trigrams, one for each pair of families and one
for each pair of languages of a family. A machine's verdict on a text is the mean weight of the
text's trigrams, so whole texts of any length are read once and need no table of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.words import text_buffers, text_slices
from lotwatch.sources.tables import read_table

FEATURES = 1 << 12
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"
# Families of languages by ISO 639-1 code. A language that is missing here is its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}


class LanguageModel(NamedTuple):
    """Languages, their family numbers, and a weight vector for each pair that is told apart."""

    languages: list[str]
    family_of: list[int]
    family_pairs: list[tuple[int, int]]
    language_pairs: list[tuple[int, int]]
    weights: np.ndarray


def _trigrams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Feature of the three bytes that end at each byte, A-Z in lower case."""
    lower = data + (((data >= 65) & (data <= 90)) * 32).astype(np.uint8)
    code = lower.astype(np.uint32)
    one, two = np.roll(code, 1), np.roll(code, 2)
    starts = at[:-1][np.diff(at) > 0]
    one[starts] = two[starts] = 32
    two[np.minimum(starts + 1, len(two) - 1)] = 32
    mixed = (code + one * np.uint32(0x101) + two * np.uint32(0x10203)) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(20)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, at = text_buffers(batch["text"])
        grams = _trigrams(data, at)
        counts = [np.bincount(grams[a:b], minlength=FEATURES) for a, b in zip(at[:-1], at[1:], strict=True)]
        shares = [(c / max(1, c.sum())).astype(np.float32).tobytes() for c in counts]
        yield pa.RecordBatch.from_pydict({"lang": batch["lang"], "shares": shares})


def fit_machine(x: np.ndarray, y: np.ndarray, passes: int = 30, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine for labels 1 and -1, by coordinate descent."""
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    norms = (x**2).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            slope = y[i] * (x[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - slope / norms[i])
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights


def train_language_model(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of labelled rows; null ones are left out.

    At most ``per_language`` distinct texts of each language are used, chosen by their hash.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    distinct = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    counts = {row["lang"]: row["texts"] for row in distinct.collect()}
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, F.lit(per_language * 1.2 / count)).otherwise(share)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003
    rows = known.where(chosen).dropDuplicates(["lang", "text"]).mapInArrow(
        _histograms, "lang string, shares binary"
    ).toPandas()
    rows = rows.groupby("lang").head(per_language).sort_values(["lang", "shares"])
    languages = sorted(rows["lang"].unique())
    named = {code: name for name, codes in FAMILIES.items() for code in codes}
    families = sorted({named.get(code, code) for code in languages})
    family_of = [families.index(named.get(code, code)) for code in languages]
    family_pairs = list(combinations(range(len(families)), 2))
    language_pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]

    x = np.stack([np.frombuffer(s, np.float32) for s in rows["shares"]]) if len(rows) else np.zeros((0, FEATURES))
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5) if len(rows) else np.ones(FEATURES)
    x = x * scale
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    language = np.array([languages.index(code) for code in rows["lang"]], int)
    weights = []
    for groups, pairs in ((np.array(family_of, int)[language], family_pairs), (language, language_pairs)):
        for a, b in pairs:
            own = np.isin(groups, (a, b))
            weights.append(fit_machine(x[own], np.where(groups[own] == a, 1.0, -1.0)) * scale)
    return LanguageModel(languages, family_of, family_pairs, language_pairs,
                         np.array(weights, np.float32).reshape(-1, FEATURES))


def _winner(members: list[int], pairs: list[tuple[int, int]], sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Member that wins most pairs for each text, and its lowest certainty against another."""
    votes, certainty = np.zeros((len(members), sides.shape[1])), np.ones((len(members), sides.shape[1]))
    for (a, b), side in zip(pairs, sides, strict=True):
        a, b = members.index(a), members.index(b)
        votes[a] += (side >= 0) + side / 1e3
        votes[b] += (side < 0) - side / 1e3
        certainty[a] = np.minimum(certainty[a], (1 + side) / 2)
        certainty[b] = np.minimum(certainty[b], (1 - side) / 2)
    best = votes.argmax(axis=0)
    return np.array(members)[best], np.take_along_axis(certainty, best[None], 0)[0]


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the likeliest language of each text, and a score from 0 to 1."""
    data, at = text_buffers(texts)
    grams = _trigrams(data, at)
    some = np.flatnonzero(np.diff(at) > 0)
    sides = np.zeros((len(model.weights), len(texts)))
    for pair, weights in enumerate(model.weights):
        found = weights[grams]
        total = np.add.reduceat(found, at[some]) if len(some) else found
        size = np.add.reduceat(np.abs(found), at[some]) if len(some) else found
        sides[pair, some] = total / np.maximum(size, 1e-9)
    split = len(model.family_pairs)
    family, sure = _winner(sorted(set(model.family_of)), model.family_pairs, sides[:split])
    language, score = np.zeros(len(texts), int), np.zeros(len(texts))
    for group in set(model.family_of):
        own = family == group
        members = [i for i, f in enumerate(model.family_of) if f == group]
        kept = [k for k, (a, _) in enumerate(model.language_pairs) if model.family_of[a] == group]
        found, certain = _winner(members, [model.language_pairs[k] for k in kept], sides[split:][kept][:, own])
        language[own], score[own] = found, np.minimum(certain, sure[own])
    return language, np.clip(score, 0, 1)


def _identify(model: LanguageModel, schema: pa.Schema):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in text_slices(batches):
            language, score = predict(model, batch["text"])
            columns = {name: batch[name] for name in schema.names}
            columns |= {"lang_pred": pa.array(names[language], pa.string()), "score": pa.array(score)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=schema)

    return identify


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to documents, judged by ``text`` alone.

    Null texts and texts without letters, and all texts if the model knows no language, are ``und``
    with score 0. Columns of these names are replaced, all others pass through.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    blank = documents.drop("lang_pred", "score").withColumns(
        {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}
    )
    if not model.languages:
        return blank
    found = blank.mapInArrow(_identify(model, to_arrow_schema(blank.schema)), blank.schema)
    known = has_letters(F.col("text"))
    return found.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0),
    })


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    number = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))
    return number % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    aside = held_out(F.col("doc_id"), 4, 2)
    model = train_language_model(documents.where(~aside))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", "score")
