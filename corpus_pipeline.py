"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` holds what the stage before kept and
``sf_dir`` the folder of tables. All but the last return the columns of ``documents``.
Rows without a ``doc_id`` are scored and redacted like any other, but no stage can single
them out to remove them as a copy or as contaminated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebay.llm import decontaminate, mixing, secret_spans, simhash, toxicity
from pulsebay.llm.queries import TOXIC_FROM
from pulsebay.llm.tables import corpus_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labelled ones calls toxic."""
    model = toxicity.train(docs, corpus_table(spark, sf_dir, "labels"))
    return toxicity.keep_below(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash class (4-word shingles, 4 bits)."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a 10-word passage of a benchmark item."""
    return decontaminate.keep_clean(docs, corpus_table(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark, also where they stand encoded; ``n_chars`` follows the text."""
    clean = secret_spans.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: stretches of documents in blocks of 256 words, dealt over shards.

    Columns: ``shard``, ``number`` (of the source), ``draw`` (these three name a block),
    ``doc_id``, ``first`` word, ``words`` and ``text``."""
    mixed, _ = mixing.mix(docs, with_text=True)
    return mixed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
