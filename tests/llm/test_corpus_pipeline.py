"""The whole pipeline over small invented tables."""

from __future__ import annotations

import corpus_pipeline
from made_up import documents, prose


def test_every_stage_takes_effect(spark, tmp_path):
    item, passage = prose(30, 900), prose(60, 901)
    texts = [prose(150, i) + (" grumbol grumbol zot" if i % 4 == 0 else "") for i in range(80)]  # invented insults
    texts += [texts[1], item, prose(90, 500) + " " + passage, passage + " " + prose(90, 501), None, ""]
    twice = prose(120, 777)  # in two equal rows with an id, and in two without
    repeated = spark.createDataFrame([(900, twice, "en", 1)] * 2 + [(None, prose(120, 778), "en", 1)] * 2, documents(spark, []).schema)
    documents(spark, texts).union(repeated).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"file:{tmp_path}").collect()
    for own in (900, None):
        pieces = [r for r in packed if r["doc_id"] == own]
        assert sum(r["length"] for r in pieces) == pieces[0]["doc_tokens"] > 200
    packed = [r for r in packed if r["doc_id"] is not None]
    kept = {r["doc_id"] for r in packed}
    toxic = set(range(0, 80, 4))
    assert len(kept & toxic) <= 2
    assert len(set(range(80)) - toxic - kept) <= 3
    assert not kept & {80, 81} and {82, 83, 84} <= kept
    sizes = {r["doc_id"]: r["doc_tokens"] for r in packed}
    assert sizes[82] < 0.75 * max(sizes.values()) and sizes[84] == 1
