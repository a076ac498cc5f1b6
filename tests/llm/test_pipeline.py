"""Each stage of the corpus pipeline against a brute-force version, and all of them in a row.

Credentials and insults here are made up for the tests."""

import pytest
from rows import documents, odd_texts, prose
from test_decontaminate import brute as passages
from test_mixing import step_by_step
from test_simhash import brute_components, brute_fingerprint

import corpus_pipeline

PASSAGE = prose(500, 14)
SECRET = "password=hunter22hunter22"
TEXTS = [*odd_texts(), *[f"{prose(i, 60)} grumblefoot {prose(i + 1, 9)}" if i % 2 else prose(i, 70) for i in range(20, 100)],
         f"{prose(300, 20)} {PASSAGE} {prose(301, 20)}", f"{prose(302, 30)} {SECRET} {prose(303, 5)}", f"{prose(304, 50)} end",
         f"{prose(304, 50)} End"]
CLASHING = ("id", "root", "score", "label", "fingerprint", "component_id", "size", "number")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs(spark).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    labels = [(i, int("grumblefoot" in (TEXTS[i] or ""))) for i in range(9, 80)] + [(None, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def docs(spark):
    """All texts, with columns named like those that the stages work with, and one row twice."""
    frame = documents(spark, TEXTS, **{name: [name] * len(TEXTS) for name in CLASHING})
    return frame.union(frame.where("doc_id = 20"))


def kept(frame):
    return sorted(r.doc_id for r in frame.collect())


def test_toxic_documents_go(spark, root):
    wanted = sorted([i for i, t in enumerate(TEXTS) if "grumblefoot" not in (t or "")] + [20] * ("grumblefoot" not in TEXTS[20]))
    assert kept(corpus_pipeline.drop_toxic(spark, docs(spark), root)) == wanted


def test_one_document_of_each_group_stays(spark, root):
    first = brute_components({i: brute_fingerprint(t) for i, t in enumerate(TEXTS)}, 4)
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs(spark), root)) == sorted(set(first.values()))


def test_documents_with_benchmark_passages_go(spark, root):
    hits = passages(dict(enumerate(TEXTS)), [("q1", PASSAGE)])
    assert kept(corpus_pipeline.drop_contaminated(spark, docs(spark), root)) == sorted([i for i, h in hits.items() if not h[1]] + [20])


def test_secrets_are_replaced_and_lengths_follow(spark, root):
    for r in corpus_pipeline.redact_secrets(spark, docs(spark), root).collect():
        text = TEXTS[r.doc_id]
        assert r.text == (text and text.replace(SECRET, "[secret]"))
        assert r.n_chars == (None if text is None else len(r.text))
        assert all(r[name] == name for name in CLASHING)


def test_the_mix_consists_of_stretches_near_the_targets(spark, root):
    frame = docs(spark)
    sizes, source = {}, {}
    for r in frame.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len((r.text or "").encode().split())
        source[r.doc_id] = r.source
    taken = dict.fromkeys(sizes, 0)
    for r in corpus_pipeline.mix_sources(spark, frame, root).collect():
        assert r.text.encode().split() == TEXTS[r.doc_id].encode().split()[r.first:r.first + r.words]
        taken[source[r.doc_id]] += r.words
    assert taken == pytest.approx(step_by_step(sizes), abs=1)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_keep_columns(spark, root, name, stage):
    empty = docs(spark).limit(0)
    out = stage(spark, empty, root)
    assert out.collect() == []
    assert name == "mixing" or out.columns == empty.columns


def test_all_stages_in_a_row(spark, root):
    mixed = corpus_pipeline.run(spark, root).collect()
    text = " ".join(r.text for r in mixed)
    assert mixed and not any(part in text for part in ("grumblefoot", SECRET, PASSAGE))
    first = brute_components({i: brute_fingerprint(t) for i, t in enumerate(TEXTS) if "grumblefoot" not in (t or "")}, 4)
    assert {r.doc_id for r in mixed} <= set(first.values())
