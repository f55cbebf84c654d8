"""The corpus pipeline on made-up documents that carry columns named like its own."""

import corpus_pipeline
import numpy as np

from encore.plans.warehouse import new_run_dir


def prose(seed, n=120):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("etaoinshrdlu"), draw.integers(2, 9))) for _ in range(n))


def documents():
    near = prose(1).split(" ")
    near[60] = "changed"
    rows = [(i, prose(i)) for i in range(40)] + [
        (40, prose(1)), (41, prose(1).replace(" ", "\n")), (42, " ".join(near)), (43, None), (44, ""),
        (45, "spam " * 300), (46, "too short"), (None, prose(60))]
    return [(i, text, f"own {i}", 0.5) for i, text in rows]


def folder(spark, rows):
    path = new_run_dir(spark, "test-pipeline")
    spark.createDataFrame(rows, "doc_id long, text string, kept string, log_weight double").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_the_documents_own_columns(spark):
    path = folder(spark, documents())
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.schema == docs.schema
        assert all(r.kept == f"own {r.doc_id}" and r.log_weight == 0.5 for r in kept.collect())


def test_good_documents_are_packed_once(spark):
    got = corpus_pipeline.run(spark, folder(spark, documents())).collect()
    ids = {r.doc_id for r in got}
    # Of the copies 1, 40, 41 and 42 one stays; the others have no words, few or repeated ones.
    assert ids - {1, 40, 41, 42} == {*range(40), None} - {1} and len(ids & {1, 40, 41, 42}) == 1
    assert sum(r.length for r in got) == sum({r.doc_id: r.doc_tokens for r in got}.values())


def test_an_empty_table_packs_to_nothing(spark):
    assert corpus_pipeline.run(spark, folder(spark, [])).count() == 0
