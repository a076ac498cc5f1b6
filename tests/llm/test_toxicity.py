"""The toxicity classifier on held-out documents and on odd rows."""

import os

from rows import documents, odd_texts, prose

from pulsebay.llm import toxicity
from pulsebay.llm.queries import toxic_documents


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = (toxic_documents(spark, root).where("held_out")
            .join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect())
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    caught = sum(r.predicted and r.toxic for r in rows) / sum(r.toxic for r in rows)
    wrong = sum(r.predicted and not r.toxic for r in rows) / sum(not r.toxic for r in rows)
    assert right > 0.96 and caught > 0.75 and wrong < 0.01


def test_scores_of_odd_rows_follow_the_learned_word(spark):
    """``grumblefoot`` is a made-up insult that marks label 1."""
    texts = [f"{prose(i, 30)} grumblefoot {prose(i + 1, 9)}" if i % 2 else prose(i, 40) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, 1), (101, None)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, texts, label=["l"] * 120, id=["i"] * 120), labels)
    odd = [*odd_texts(), "GRUMBLEFOOT", f"{prose(900, 5000)} grumblefoot"]
    scores = {r.doc_id: r.score for r in toxicity.score(documents(spark, odd, score=["s"] * len(odd)), model).collect()}
    assert len(scores) == len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2] < 0.5 and scores[4] == scores[5] < 0.5 and scores[6] < 0.5
    assert scores[9] > 0.5 and scores[10] > 0.5


def test_without_labels_every_text_scores_alike(spark):
    frame = documents(spark, odd_texts())
    model = toxicity.train(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(frame, model).collect()} == {0.5}
    assert toxicity.score(frame.limit(0), model).collect() == []
