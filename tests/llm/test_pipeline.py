"""The pipeline over a few invented documents: what each stage drops, and what the token files hold."""

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from haulkpi.llm import mixing
from tests.llm.corpus import prose


def test_each_stage_works_on_what_the_last_one_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = {i: prose(3000 + i, 200) for i in range(40)}
    item = " ".join(prose(3100, 60).split())
    others = {50: good[3], 51: good[3], 52: f"{item}\n{prose(3101, 90)}", 53: "too short", 54: None, 55: "# | # |\n" * 40}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in {**good, **others}.items()]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = corpus_pipeline.documents(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        before = docs
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == before.columns
        left[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert left["quality_rules"] == [*good, 50, 51, 52]
    assert left["near_duplicates"] == [*good, 52]
    assert left["decontamination"] == [*good]
    mixed = mixing.mixed_sizes(spark.read.parquet(f"{folder}/decontamination")).collect()
    assert left["source_mix"] == sorted(r.doc_id for r in mixed for _ in range(r.copies))

    index = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in index.collect()) == left["source_mix"]
    last = index.orderBy(F.desc("start")).first()
    assert last.start + last.n_tokens == index.agg(F.sum("n_tokens")).first()[0]
