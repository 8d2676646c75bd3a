"""Jobs over the lake's text tables: ``documents``, ``embeddings``, ``pages``,
``conversations`` and ``labels``. Each takes the session and the folder with the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    compression,
    cross_entropy,
    discriminant,
    hard_negatives,
    host_rules,
    importance,
    language,
    learned_index,
    mixing,
    packing,
    secrets,
    simhash,
    wrappers,
)
from ledgerline.llm.samples import in_fold
from ledgerline.sources.tables import read_lake_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their own text and of their host."""
    judged = host_rules.judge_documents(read_lake_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_rejected",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_lake_table(spark, data_dir, "embeddings")
    return learned_index.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def _predicted(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select(
        "doc_id", in_fold("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is kept out of the training."""
    labels = read_lake_table(spark, data_dir, "labels").filter(~in_fold("doc_id", 5, 0))
    return _predicted(compression.score_toxicity(read_lake_table(spark, data_dir, "documents"), labels), 5, 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a third of the labels is kept out of the training."""
    labels = read_lake_table(spark, data_dir, "labels").filter(~in_fold("doc_id", 3, 1))
    return _predicted(discriminant.score_quality(read_lake_table(spark, data_dir, "documents"), labels), 3, 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a fifth of the documents is kept out of the training."""
    docs = read_lake_table(spark, data_dir, "documents")
    found = language.identify(docs, docs.filter(~in_fold("doc_id", 5, 0)))
    return found.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of other labels that score nearly as high as the positives of every hundredth embedding.

    Components are compared as whole numbers of 256ths. A seventh of the
    vectors takes the next label, so that labels don't simply follow clusters.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_lake_table(spark, data_dir, "embeddings").filter("embedding IS NOT NULL").filter(finite)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    vectors = rows.select("vec_id", whole, label)
    return hard_negatives.mine_hard_negatives(vectors, vectors.filter("vec_id % 100 = 0"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness of each document to the benchmark texts, and the tenth of the documents drawn by it."""
    docs = read_lake_table(spark, data_dir, "documents")
    drawn = importance.resample(docs, read_lake_table(spark, data_dir, "benchmark"), percent=10, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def dialogue_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like the conversations than like all documents."""
    conversations = read_lake_table(spark, data_dir, "conversations")
    return cross_entropy.score_documents(read_lake_table(spark, data_dir, "documents"), conversations)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    articles = wrappers.extract_articles(read_lake_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.char_length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the patterns' finds, and all spans."""
    found = secrets.scan_documents(read_lake_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != secrets.TAGGED)
    counts = [count(kind) for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the first document of its group."""
    return simhash.near_duplicates(read_lake_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mixed = mixing.mix(read_lake_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_lake_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
