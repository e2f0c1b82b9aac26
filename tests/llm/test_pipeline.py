"""The stages from raw documents to packed sequences, one after another."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(9)
    rude = ["gromblax", "snurfle", "vexnik", "drubbo"]  # invented for this test
    text = lambda extra=(): " ".join([*(f"w{rng.randrange(500)}" for _ in range(60)), *extra])
    toxic = [text(rng.sample(rude, 3)) + " end" for _ in range(60)]
    clean = [text() for _ in range(200)]
    clean += [clean[0], clean[1].replace(" ", "\n"), None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate([*clean, *toxic])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= len(clean))) for i, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        kept.append(sorted(r["doc_id"] for r in left.select("doc_id").collect()))
    assert kept[0] == [*range(204)]
    assert len(kept[1]) == 201 and not {200, 203} & set(kept[1]) and len({1, 201} & set(kept[1])) == 1
    assert kept[2] == kept[1] and set(kept[3]) <= set(kept[2])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(kept[3])


def test_duplicate_stages_judge_rows_that_share_an_id(spark, make_docs):
    rng = random.Random(10)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(50)) for _ in range(5))
    rows = [(1, a), (2, a + " "), (2, b), (3, c), (3, c), (None, d), (None, d), (4, e), (4, e.replace(" ", "\n", 1))]
    docs = make_docs([None]).limit(0)
    table = spark.createDataFrame([(i, t, "en", "s", 0, "x", 1, "y", 2, 3) for i, t in rows], docs.schema)
    for stage in (corpus_pipeline.remove_exact_duplicates, corpus_pipeline.remove_near_duplicates):
        left = stage(spark, table, "")
        assert left.columns == table.columns
        assert sorted(["".join(r["text"].split()) for r in left.collect()]) == sorted("".join(t.split()) for t in (a, b, c, d, e))
        assert stage(spark, docs, "").collect() == []
    ids = sorted((r["doc_id"] or 0) for r in corpus_pipeline.remove_near_duplicates(spark, table, "").collect())
    assert ids == [0, 1, 2, 3, 4]
