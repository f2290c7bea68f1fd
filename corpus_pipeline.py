"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns what it keeps; ``data_dir``
holds the tables that it needs besides the documents. All stages but the last
return the columns of ``documents``. ``run`` writes every stage's result as Parquet
in the shared checkpoint folder and reads it again, so a lost executor never sends
Spark back past the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.materialize import materialize
from ledgerlens.llm import bpe, decontamination, lines, near_duplicates, toxicity
from ledgerlens.llm.queries import read, toxicity_training_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"),
                                  toxicity_training_rows())
    return toxicity.score_toxicity(docs, model, out_col="toxicity").where("toxicity < 0.5").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that a good part of their source shares."""
    return lines.drop_boilerplate_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, data_dir, "benchmark")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    return bpe.round_trip(docs).select(
        "doc_id", "lang", "source", bpe.n_tokens(F.col("token_ids")).alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
