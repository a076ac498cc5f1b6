"""Product search by relevance (BM25): rare words count more, and long names less."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebay.functions import tokens

#: How soon further occurrences of a word stop counting, and how much a name's length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def token_index(names: DataFrame, column: str = "product_name") -> DataFrame:
    """For each word of each distinct name: ``token``, the name, and its ``weight`` in a score."""
    words = names.select(column).distinct().select(column, tokens(F.col(column)).alias("words")).where("size(words) > 0")
    total = words.agg(F.count("*").alias("names"), F.avg(F.size("words")).alias("length"))
    names_in_all, length = total.select("names").scalar(), total.select("length").scalar()
    terms = words.select(column, F.size("words").alias("length"), F.explode(F.transform(
        F.array_distinct("words"), lambda t: F.struct(
            t.alias("token"), (F.size("words") - F.size(F.filter("words", lambda w: w != t))).alias("times")))).alias("term"))
    terms = terms.select(column, "length", "term.*")
    having = terms.groupBy("token").agg(F.count("*").alias("having"))
    rarity = F.log(1 + (names_in_all - F.col("having") + 0.5) / (F.col("having") + 0.5))
    often = (F.col("times") * (SATURATION + 1)
             / (F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / length)))
    return terms.join(having, "token").select("token", column, (rarity * often).alias("weight"))


def search_results(shop: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most relevant products for every search text of the shop log.

    Searches with the same words in the same order are one, named by its words; ``searches`` counts
    its rows. One that matches nothing has a single row without rank. Scores that differ in
    rounding only are equal, and equal ones go by name. Distinct searches meet distinct names through
    the words they share, so the log's size and its most frequent searches don't add work."""
    asked = (shop.select(F.array_join(tokens(F.col("search_query")), " ").alias("search")).where("search <> ''")
             .groupBy("search").agg(F.count("*").alias("searches")))
    words = asked.select("search", F.explode(F.array_distinct(F.split("search", " "))).alias("token"))
    scores = (words.join(token_index(shop), "token").groupBy("search", "product_name").agg(F.sum("weight").alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc(F.round("score", 10)), "product_name")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return asked.join(ranked, "search", "left").select("search", "rank", "product_name", "score", "searches")
