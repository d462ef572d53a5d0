"""The corpus pipeline on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_corpus import frame, prose

OTHER_WORDS = [a + b for a in ("schw", "pfl", "zw", "str") for b in ("eich", "ung", "acht", "olz", "ern")]
QUESTION = "a train leaves the old station with 12 wagons and needs 3 hours to reach the next town by the sea"


def save(spark, folder, documents):
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", QUESTION), (None, None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_each_stage_keeps_columns_and_drops_its_rows(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, prose(rng, 60), "en", "a") for i in range(60)]
    rows += [(100 + i, " ".join(rng.choice(OTHER_WORDS) for _ in range(60)), "de", None) for i in range(60)]
    rows += [(200, rows[0][1], "en", "b"), (201, None, None, None), (202, "", "en", "a"), (203, "12 34", "de", "a"),
             (204, f"{prose(rng, 60)} {QUESTION} {prose(rng, 60)}", "en", "a"), (205, prose(rng, 20000), "en", "a")]
    save(spark, tmp_path, frame(spark, rows))
    docs = corpus_pipeline.table(spark, str(tmp_path), "documents")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == columns
        kept.append({row.doc_id for row in docs.select("doc_id").collect()})
    clean = {row[0] for row in rows} - {201, 202, 203}
    assert kept == [clean, clean - {200}, clean - {200, 204}]


def test_empty_table(spark, tmp_path):
    save(spark, tmp_path, frame(spark, []))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
