"""Mixing sources to target weights, in fixed-length blocks of words.

The words of each source, laid end to end, are packed into blocks. A source's share of the
mix is a number of block draws; each draw falls into an output shard at random, so the
counts of a source over the shards are multinomial, while its total stays exact. Draw k
takes the block that a pseudorandom permutation of the source's blocks puts at k, and
starts a new permutation when all have been taken. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebay.llm.tables import written

#: White space separates words: space and 09-0D.
WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, and block draws in an output shard on average.
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
#: Documents numbered, or draws made, by one task at once.
RUN_ROWS = 5_000
#: Rounds of the permutation; each moves about half of the indexes.
ROUNDS = 12


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Words that each source should give: columns ``source``, ``source_size``, ``number``, ``target``.

    Sources in code-point order, null last, take the weights in turn and share the sum of all
    sizes by them. A target stops at ``most`` times its source's size; the excess is shared
    by weight among the others until none is above."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(order) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("top", F.col("source_size") * float(most)))
    # Sources reach their top in the order of top / weight. What a unit of weight gets when all
    # before a source have reached theirs rises until the first source that stays below.
    fill = Window.orderBy(F.col("top") / F.col("weight"), "number")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    unit = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("top").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = sources.withColumn("unit", unit)
    ranked = ranked.withColumn("level", F.max("unit").over(everything))
    return ranked.select("source", "source_size", "number",
                         F.least("top", F.col("level") * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 ... size - 1 that ``keys`` choose.

    In each round an index and its mirror image around a random point either change places
    or stay, as a hash of the larger of the two says."""
    def step(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *keys), size) - at, size)
        swap = F.xxhash64(F.greatest(at, mirror), turn, *keys) % 2 == 0
        return F.when(swap, mirror).otherwise(at)

    turns = F.array(*(F.lit(i) for i in range(ROUNDS)))
    return F.aggregate(turns, index.cast("long"), step)


def _numbered(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's first word and the word after its last, counted within its source.

    Documents are counted in runs of bounded size, then the runs, so a source that holds
    most rows loads no single task."""
    runs = F.lit(max(1, documents.count() // RUN_ROWS))
    rows = (documents.where("size > 0").withColumn("run", F.pmod(F.xxhash64("id"), runs))
            .join(sources.select("source", "number"), F.col("source").eqNullSafe(F.col("from")))
            .select("row", "id", "number", "run", "size"))
    totals = rows.groupBy("number", "run").agg(F.sum("size").alias("total"))
    before = (F.sum("total").over(Window.partitionBy("number").orderBy("run")) - F.col("total")).alias("before")
    inside = Window.partitionBy("number", "run").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("before") + F.sum("size").over(inside)
    return (rows.join(totals.select("number", "run", before), ["number", "run"])
            .withColumn("end", end).withColumn("begin", F.col("end") - F.col("size"))
            .select("row", "id", "number", "begin", "end"))


def _draws(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """One row per drawn block: shard, source number, block, and how many of its words are used."""
    size, target = F.col("source_size"), F.round("target").cast("long")
    full = F.floor(size / block_words)
    # Full blocks come in permuted order and the short last one ends each pass.
    each = full + F.when(size % block_words > 0, 1).otherwise(0)
    count = F.floor(target / size) * each + F.ceil((target % size) / block_words)
    plan = (sources.where("source_size > 0 and target >= 0.5")
            .select("number", size, target.alias("wanted"), full.alias("full"), each.alias("each"), count.alias("count")))
    shards = plan.agg(F.greatest(F.lit(1), F.ceil(F.sum("count") / shard_blocks))).scalar()
    runs = (plan.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("count") - 1) / RUN_ROWS))).alias("run"))
            # A fixed number of tasks: Spark would join these few rows into one task, before each makes its draws.
            .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "run"))
    first = F.col("run") * RUN_ROWS
    last = F.least(F.col("count"), first + RUN_ROWS) - 1
    draws = runs.select("*", F.explode(F.sequence(first, last)).alias("draw"))
    turn, at = F.floor(F.col("draw") / F.col("each")), F.col("draw") % F.col("each")
    rest = F.col("wanted") - turn * size - at * block_words
    return draws.select(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "number", "draw"), shards).alias("shard"), "number", "draw",
        F.when(at < F.col("full"), permuted(at, F.col("full"), F.lit(seed), F.col("number"), turn))
        .otherwise(at).alias("block"),
        F.least(rest, F.lit(block_words)).alias("used"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3,
        block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 7,
        key: str = "doc_id", text: str = "text", source: str = "source",
        with_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents with their shares.

    The mix has a row for each stretch of a document in a drawn block: ``shard``, ``number``
    (of the source), ``draw``, ``id``, ``first`` word and ``words``, and its ``text`` if
    asked for. Stretches with equal shard, number and draw make one block. The documents
    come back as ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``, the
    words that the mix takes, repeats counted. No document gives more than ``most`` (a whole
    number) times its size. Null and empty texts have size 0 and give nothing; a null source
    is a source; rows that repeat an id are mixed separately. Equal input and seed give an
    equal mix."""
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(source).alias("from"),
        F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        *([F.col(text).cast("string").alias("text")] if with_text else []))
    rows = written(rows, "document-sizes")
    sources = written(targets(rows.select(F.col("from").alias("source"), "size"), weights, most), "source-targets")
    spans = _numbered(rows.select("row", "id", "from", "size"), sources)
    # A document lies in every block that its words reach.
    lying = spans.select("row", "id", "number", "begin", "end", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"))
    start = F.greatest("begin", F.col("block") * block_words)
    stop = F.least("end", F.col("block") * block_words + F.col("used"))
    # The draws grow with the corpus, so they are merged by block and never broadcast.
    drawn = (lying.join(_draws(sources, block_words, shard_blocks, seed).hint("merge"), ["number", "block"])
             .where(stop > start)
             .select("shard", "number", "draw", "row", "id", (start - F.col("begin")).alias("first"),
                     (stop - start).alias("words")))
    taken = drawn.groupBy("row").agg(F.sum("words").alias("taken"))
    shares = (rows.drop("text").join(taken, "row", "left")
              .join(sources, F.col("source").eqNullSafe(F.col("from")))
              .select("id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    if with_text:
        drawn = _with_text(drawn, rows)
    return drawn.drop("row"), shares


def _with_text(drawn: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each stretch's words, separated by single spaces. A text is split once for all of them."""
    stretches = drawn.groupBy("row").agg(F.collect_list(F.struct("shard", "number", "draw", "first", "words")).alias("parts"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    cut = F.transform(F.array(words), lambda all_words: F.transform("parts", lambda p: F.struct(
        p["shard"].alias("shard"), p["number"].alias("number"), p["draw"].alias("draw"), p["first"].alias("first"),
        p["words"].alias("words"),
        F.array_join(F.slice(all_words, (p["first"] + 1).cast("int"), p["words"].cast("int")), " ").alias("text"))))
    return (rows.select("row", "id", "text").join(stretches, "row")
            .select("row", "id", F.explode(F.element_at(cut, 1)).alias("part")).select("row", "id", "part.*"))
