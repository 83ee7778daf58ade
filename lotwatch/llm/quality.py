"""Text quality by a sparse ensemble of rules.

Shallow trees over a text's statistics are cut into their paths. Each path is a rule, a conjunction
of thresholds. A lasso logistic regression keeps the few rules that matter, and those become one
Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.language import held_out
from lotwatch.llm.words import SPACED, text_buffers, text_slices, word_rule, words_of
from lotwatch.session import shared_root
from lotwatch.sources.tables import read_table

LABELLED_ROWS = 20_000
TREES = 20
DEPTH = 4
LINES = word_rule(b"\n")
# Shares of a text's bytes, by kind.
KINDS = {
    "upper_case": range(65, 91), "digits": range(48, 58), "line_ends": (10,), "full_stops": (46,),
    "commas": (44,), "other_symbols": [b for b in range(33, 127) if not chr(b).isalnum() and b not in (44, 46)],
    "not_ascii": range(128, 256),
}
STATISTICS = [
    *KINDS, "words", "word_length", "longest_word", "distinct_words", "top_word", "lines",
    "line_words", "distinct_lines", "top_line",
]


def _variety(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct share of each text's items, and the share of its commonest one."""
    counts = np.diff(offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    keys = np.sort((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    heads = np.flatnonzero(np.append(True, np.diff(keys) != 0)) if len(keys) else row
    sizes = np.diff(np.append(heads, len(keys)))
    distinct, top = np.zeros(len(counts)), np.zeros(len(counts))
    np.add.at(distinct, row[heads], 1)
    np.maximum.at(top, row[heads], sizes)
    return distinct / np.maximum(counts, 1), top / np.maximum(counts, 1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, at = text_buffers(batch["text"])
        size = np.maximum(np.diff(at), 1)
        found = {}
        for kind, members in KINDS.items():
            table = np.zeros(256, bool)
            table[list(members)] = True
            found[kind] = np.diff(np.append(0, np.cumsum(table[data]))[at]) / size
        words, lines = words_of(batch["text"], SPACED), words_of(batch["text"], LINES)
        counts, line_counts = np.diff(words.offsets), np.diff(lines.offsets)
        lengths = words.ends - words.starts
        longest = np.zeros(len(counts))
        np.maximum.at(longest, np.repeat(np.arange(len(counts)), counts), lengths)
        found |= {
            "words": counts, "longest_word": longest, "lines": line_counts,
            "word_length": np.diff(np.append(0, np.cumsum(lengths))[words.offsets]) / np.maximum(counts, 1),
            "line_words": counts / np.maximum(line_counts, 1),
        }
        found["distinct_words"], found["top_word"] = _variety(words.hashes, words.offsets)
        found["distinct_lines"], found["top_line"] = _variety(lines.hashes, lines.offsets)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(found[name].astype(float)) for name in STATISTICS)],
            ["doc_id", *STATISTICS],
        )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Statistics of every text, by ``doc_id``. Null and empty texts have zeros."""
    columns = ", ".join(f"{name} double" for name in STATISTICS)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, f"doc_id long, {columns}")


Rule = tuple[tuple[str, str, float], ...]


def tree_rules(description: str) -> list[Rule]:
    """Every path of the trees that a forest describes, from the root to each node."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth, feature, sign, limit = found.groups()
            path = [step for step in path if step[0] < len(depth)]
            path.append((len(depth), (STATISTICS[int(feature)], sign, float(limit))))
            rules[tuple(step for _, step in path)] = None
    return list(rules)


def rule_column(rule: Rule) -> Column:
    """1 where all conditions of a rule hold, else 0."""
    checks = [F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule]
    return reduce(Column.__and__, checks).cast("double")


def train_quality_rules(labelled: DataFrame, most_rows: int = LABELLED_ROWS) -> Column:
    """Learn a score from rows of statistics with a ``quality`` of 0 or 1.

    At most about ``most_rows`` rows are used, chosen by a hash of their statistics. Returns the
    score as a column expression over the statistics: the higher, the likelier quality is 1. Where
    only one label occurs that is the score everywhere, and without any labels it is 0.5.
    """
    known = labelled.where("quality in (0, 1)")
    rows, mean = known.agg(F.count("*"), F.avg("quality")).first()
    if not rows or mean in (0, 1):
        return F.lit(0.5 if not rows else float(mean))
    part = F.pmod(F.xxhash64(*STATISTICS), F.lit(1_000_003)) <= most_rows / rows * 1_000_003
    sample = known.where(part).select(
        array_to_vector(F.array(*STATISTICS)).alias("features"), F.col("quality").cast("double"), *STATISTICS
    ).checkpoint()
    forest = RandomForestClassifier(
        labelCol="quality", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=1
    ).fit(sample)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return F.lit(float(mean))
    fired = sample.select("quality", array_to_vector(F.array(*map(rule_column, rules))).alias("fired"))
    lasso = LogisticRegression(
        featuresCol="fired", labelCol="quality", elasticNetParam=1.0, regParam=0.001, maxIter=60
    ).fit(fired)
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray().tolist(), strict=True):
        if weight:
            total = total + rule_column(rule) * weight
    return 1 / (1 + F.exp(-total))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out."""
    shared_root(spark)
    statistics = text_statistics(read_table(spark, tables_dir, "documents")).checkpoint()
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    score = train_quality_rules(statistics.join(labels.select("doc_id", "quality"), "doc_id"))
    return statistics.select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
