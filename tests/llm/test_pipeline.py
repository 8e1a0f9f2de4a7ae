"""The whole pipeline over made-up documents, with columns named like those that stages add."""

import random

import corpus_pipeline

SOURCES = ("a", "b", None)


def test_documents_go_through_all_stages(spark, tmp_path):
    rng = random.Random(21)  # invented words

    def words(n, stem="w"):
        return " ".join(f"{stem}{rng.randrange(3000)}" for _ in range(n))

    texts = {i: f"{words(60)}\n{words(40)}." for i in range(240)}
    toxic = [i for i in range(0, 60, 3)]
    for i in toxic:
        texts[i] = f"{words(30)} vile{i % 2} awful{i % 3} vile{i % 2} {words(30)}"
    for i in range(1, 240, 2):
        texts[i] = f"home about contact\n{texts[i]}"
    leak = words(80, "leak")
    texts |= {300: texts[100], 301: f"{texts[102]} end", 302: f"{leak}\n{words(10)}", 303: None, 304: ""}
    docs = [(i, t, "en", SOURCES[i % 2], len(t or ""), f"s{i}", i) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, size long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not kept.keys() & {300, 301, 302, 303, 304}  # copies, the leak, and rows without words
    assert len(kept.keys() & set(toxic)) < 5
    assert all(r.score == f"s{i}" and 0 < r.taken <= 3 * r.size for i, r in kept.items())
    assert not any("home about contact" in r.text for r in kept.values())
    assert len(kept) > 120


def test_stages_keep_the_columns(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, n_chars long, score string, taken int")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and out.collect() == [], name
