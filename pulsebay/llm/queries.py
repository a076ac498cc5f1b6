"""Runnable jobs over a folder of corpus tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebay.llm import (decontaminate, language_model, licenses, mixing, neighbours, packing, quality, repeats,
                          secret_spans, simhash, toxicity, whitening)
from pulsebay.llm.tables import corpus_table

#: Scores from here on count as toxic.
TOXIC_FROM = 0.7
#: Documents with at least this quality are kept.
KEEP_FROM = 0.5


def _remainder(divisor: int, key: str = "doc_id"):
    """Splits documents into stable folds."""
    return F.crc32(F.col(key).cast("string")) % divisor


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a 10-word passage of a benchmark item."""
    found = decontaminate.contamination(corpus_table(spark, root, "documents"),
                                        corpus_table(spark, root, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    documents = corpus_table(spark, root, "documents")
    labels = corpus_table(spark, root, "labels").where(_remainder(3) != 1)
    model = toxicity.train(documents, labels)
    return toxicity.score(documents, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    _, shares = mixing.mix(corpus_table(spark, root, "documents"))
    return shares.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts and spans of those in plain sight, and all spans."""
    found = secret_spans.scan_secrets(corpus_table(spark, root, "documents"))
    plain = F.filter("secrets", lambda s: ~s["decoded"])
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size("plain") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_spans.KINDS]
    return (found.withColumn("plain", plain)
            .select("doc_id", *counts, F.sha2(secret_spans.span_text(F.col("plain")), 256).alias("base_sha256"),
                    secret_spans.span_text(F.col("secrets")).alias("spans")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: 4-word shingles, at most 4 of 64 bits apart."""
    return simhash.near_duplicates(corpus_table(spark, root, "documents"), shingle=4, distance=4)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every fiftieth vector."""
    vectors = corpus_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), count=5)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from heuristics alone, and whether to keep it."""
    scored = quality.score_quality(corpus_table(spark, root, "documents"))
    return scored.select("doc_id", "score", "label_score", (F.col("score") >= KEEP_FROM).alias("keep"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every text, learned from nine tenths of the documents."""
    documents = corpus_table(spark, root, "documents")
    scores = language_model.score_texts(documents, documents.where(_remainder(10) != 0))
    return scores.select("doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that stand earlier too."""
    found = repeats.remove_repeats(corpus_table(spark, root, "documents"), window=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.find_licenses(corpus_table(spark, root, "documents"), licenses.notices(spark))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 1,024 tokens; a row for each piece of a document.

    The tokenizer's ranks are read from the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = packing.pack(corpus_table(spark, root, "documents"), vocabulary, packing.Limits(tokens=1024))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four components of largest variance of every vector, scaled to variance one."""
    found = whitening.whiten(corpus_table(spark, root, "embeddings"), components=4)
    return (found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained",
                    "identity_error"))
