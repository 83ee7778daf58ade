"""From raw documents to sharded training data, stage by stage.

Every stage is a function of (spark, docs, tables folder). Its result is written as Parquet and read
again as the documents of the next one. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.contamination import find_items
from lotwatch.llm.language import UNKNOWN, identify_languages, train_language_model
from lotwatch.llm.mixing import mix_sources, ranked_weights, word_count
from lotwatch.llm.near_duplicates import near_duplicate_groups
from lotwatch.llm.sharding import shard_documents
from lotwatch.session import new_run_folder
from lotwatch.sources.tables import read_table

# Share of common shingles from which one of two documents adds too little to train on both.
NEAR_DUPLICATE_PERCENT = 80


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one that no operator's own columns can clash with."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), "text")


def _unpacked(name: str) -> Column:
    return F.col("text") if name == "text" else F.col(f"document.`{name}`").alias(name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    The rest get the language that their text shows as ``lang``. Without any labelled document,
    nothing can be told apart and only texts without letters go.
    """
    model = train_language_model(docs)
    found = identify_languages(_packed(docs), model)
    known = found.where(F.col("text").rlike(r"\p{L}"))
    language = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")).otherwise(F.col("document.lang"))
    return known.select(*[language.alias(c) if c == "lang" else _unpacked(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id come last, and rows that repeat both id and text are copies as well.
    Texts without words stay.
    """
    found = near_duplicate_groups(docs, NEAR_DUPLICATE_PERCENT).groupBy(
        F.col("doc_id").alias("found id"), F.col("text_hash").alias("found hash")
    ).agg(F.first("kept").alias("kept"), (F.max("n_shingles") * (F.count("*") - 1) > 0).alias("repeated"))
    found = found.where("not kept or repeated").checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("found id")) & (F.xxhash64("text") == F.col("found hash"))
    one_each = docs.withColumn("text hash", F.xxhash64("text")).join(
        found.where("kept"), same, "left_semi"
    ).dropDuplicates(["doc_id", "text hash"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.join(found, same, "left_anti").union(one_each)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; an empty benchmark drops none."""
    found = find_items(_packed(docs), read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select(*[_unpacked(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their shares of all words.

    A document that the mix takes twice is there twice. Documents without words add nothing to a
    mix and stay if their source's share is at least one.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mix_sources(sized, ranked_weights(docs)).where("copies > 0").distinct().select(
        F.col("doc_id").alias("mixed id"), F.col("source").alias("mixed source"),
        F.col("size").alias("mixed size"), "copies",
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("mixed id"))
        & F.col("source").eqNullSafe(F.col("mixed source"))
        & (word_count(F.col("text")) == F.col("mixed size"))
    )
    each = F.explode(F.sequence(F.lit(1), F.col("`copies of the document`"))).alias("copy")
    taken = docs.join(copies.withColumnRenamed("copies", "copies of the document"), same)
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns], each).select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = new_run_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
