"""The pipeline's stages on made-up documents and its run over stored tables."""

from __future__ import annotations

import corpus_pipeline
from made_up_texts import ODD_TEXTS, prose


def test_each_stage_takes_effect(spark, documents, tmp_path):
    item = prose(50, 40)
    texts = [*ODD_TEXTS, f"{prose(1, 200)}\n{prose(2, 60)}", f"{prose(3, 200)}\n{prose(2, 60)}", f"{prose(1, 200)}\n{prose(2, 60)}", f"{prose(4, 90)} {item}"]
    n = len(ODD_TEXTS)
    docs = documents(texts).selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as bigint) n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, str(tmp_path))
        rows.write.parquet(f"{tmp_path}/{name}")
        rows = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r for r in rows.collect()}
        if name != "encode_tokens":
            assert rows.columns == docs.columns
    with_letters = {i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")}
    assert set(kept["identify_language"]) == with_letters == set(kept["drop_repeated_lines"])
    assert all(r.lang == "en" for r in kept["identify_language"].values())
    assert kept["drop_repeated_lines"][n + 1].text == prose(3, 200) and kept["drop_repeated_lines"][n + 2].text == ""
    assert {n, n + 1, n + 3} <= set(kept["drop_near_duplicates"])
    assert set(kept["drop_near_duplicates"]) - set(kept["drop_benchmark_leaks"]) == {n + 3}
    run = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert run == {i: r.n_tokens for i, r in kept["encode_tokens"].items()} and run[n] > 0


def test_documents_without_any_language_label_are_kept(spark, documents):
    docs = documents([prose(1, 20), "123", None, prose(2, 20)]).selectExpr("doc_id", "text", "cast(null as string) lang")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, "und"), (3, "und")]
