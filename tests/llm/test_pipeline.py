"""The corpus pipeline on small tables: what each stage keeps, and where the last one puts it."""

import os
from collections import Counter

import corpus_pipeline
from stockwise.llm.storage import saved


def test_each_stage_works_on_what_the_one_before_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")  # enough toxic examples to learn from
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    # a third of the labelled documents have no word that would tell; these do
    insults = "(?i)\\b(trash|idiot|clown|scum|worthless|moron|pathetic|loser|disgusting|stupid)\\b"
    telling = toxic & {r.doc_id for r in docs.where(docs.text.rlike(insults)).collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline-test")
        ids = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert ids and set(ids) <= kept, name
        if name == "toxicity":
            assert len(set(ids) & telling) < 0.2 * len(telling) and len(kept - set(ids) - toxic) < 0.05 * len(kept)
        if name in ("toxicity", "near_duplicates", "decontamination"):
            assert max(ids.values()) == 1, name
        if name != "sharding":
            assert docs.columns == columns, name
        kept = set(ids)
    places = Counter((r.shard, r.slot) for r in docs.select("shard", "slot").collect())
    sizes = Counter(shard for shard, _ in places)
    assert max(places.values()) == 1 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all((shard, slot) in places for shard, n in sizes.items() for slot in range(n))
