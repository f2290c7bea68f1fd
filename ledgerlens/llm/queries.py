"""The corpus operations applied to whole tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, decontamination, html_text, language, lines, manifest, near_duplicates, nearest, quality, ranked_search,
               sharding, toxicity, urls)
from .training import text_checksum


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; every third labelled row (by checksum) is held out of the training."""
    docs = read(spark, data_dir, "documents")
    held_out = text_checksum(F.col("doc_id")) % 3 == 1
    model = quality.fit_quality(docs, read(spark, data_dir, "labels"), ~held_out)
    return judged(quality.score_quality(docs.select("doc_id", "text"), model), held_out)


def toxicity_training_rows() -> Column:
    """Labelled rows that toxicity may be learned from; every fifth (by checksum) is held out."""
    return text_checksum(F.col("doc_id")) % 5 != 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels"), toxicity_training_rows())
    return judged(toxicity.score_toxicity(docs.select("doc_id", "text"), model), ~toxicity_training_rows())


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them, per document."""
    texts = read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(texts).select(
        "doc_id", bpe.n_tokens(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule if any."""
    examples = spark.createDataFrame(urls.LABELLED_URLS, "url string, unwanted int")
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages, urls.fit_urls(examples)).select("page_id", "host", "path", "rule", "verdict", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return nearest.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that a large part of its source's documents share."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return lines.drop_boilerplate_lines(docs, dropped_col="lines_dropped")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of every document."""
    return sharding.assign_shards(read(spark, data_dir, "documents").select("doc_id")).select("doc_id", "slot", "shard")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the known ones; every third (by checksum) is held out."""
    docs = read(spark, data_dir, "documents")
    held_out = text_checksum(F.col("doc_id")) % 3 == 1
    model = language.fit_languages(docs, ~held_out)
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof against the root of the dataset, tried out on altered copies of every fifth (by checksum)."""
    altered = manifest.leaf_digest(text=F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    claimed = F.when(text_checksum(F.col("doc_id")) % 5 == 0, altered).otherwise(manifest.leaf_digest())
    proofs = manifest.prove(read(spark, data_dir, "documents"), claimed)
    return (proofs.select("doc_id", "leaf", "subroot", "root", manifest.digest(manifest.siblings(F.col("path"))).alias("proof_sha256"),
                          manifest.folded(F.col("claimed"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
