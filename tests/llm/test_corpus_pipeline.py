"""Stages of the corpus pipeline on small texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_any_language_label_are_kept(spark, sf_small):
    docs = spark.createDataFrame([(1, "A clean text", None, "web", 12), (2, "12 %", None, "web", 4), (3, None, None, "web", 0)], DOCUMENTS)
    assert [tuple(r) for r in corpus_pipeline.known_language(spark, docs, sf_small).collect()] == [(1, "A clean text", None, "web", 12)]


def test_benchmark_passages_are_cut_and_short_answers_stay(spark, tmp_path):
    passage = "Which of these eleven rivers flows north past the old harbour?"
    spark.createDataFrame([("a", passage), ("b", "yes")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [f"Été: yes, we asked. {passage.upper()} – And so on.", "yes", passage]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in enumerate(texts)], DOCUMENTS)
    left = "Été: yes, we asked. ? – And so on."
    assert sorted(tuple(r) for r in corpus_pipeline.no_benchmark(spark, docs, str(tmp_path)).collect()) == [(0, left, "en", "web", len(left)), (1, "yes", "en", "web", 3)]


def clashing(spark, texts):
    """Documents with further columns, named like those that stages add for a while."""
    rows = [(k, t, "en", "web", len(t or ""), "a", "b", "c") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{DOCUMENTS}, language string, identifiers string, disclosures string")


def test_one_copy_stays_of_each_group(spark, sf_small):
    text = " ".join(f"word{k}" for k in range(40))
    kept = corpus_pipeline.one_of_each(spark, clashing(spark, [text + " end", text, "other", None, "", "other", None]), sf_small)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4, 6]
    assert "language" in kept.columns


def test_personal_data_is_replaced_beside_clashing_columns(spark, sf_small):
    """The address and the short name are invented."""
    texts = ["Ask Ana at ana.b@example.org today", None, "", *[f"nothing to see here {k}" for k in range(500)]]
    docs = clashing(spark, texts)
    out = {r["doc_id"]: r for r in corpus_pipeline.no_personal_data(spark, docs, sf_small).collect()}
    assert "ana" not in out[0]["text"].lower().replace("[email]", "")
    assert (out[0]["n_chars"], out[0]["identifiers"], out[1]["text"], out[2]["text"]) == (len(out[0]["text"]), "b", None, "")
    assert len(out) == len(texts)


def test_all_stages_run_on_clashing_columns_and_empty_tables(spark, tmp_path):
    words = "the river went over old stones and then into a wide green valley where people grew maize".split()
    texts = [" ".join(words[k:] + words[:k]) for k in range(12)] + [None, "", "12 %", " ".join(words)]
    spark.createDataFrame([("a", "nothing of the kind")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clashing(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    out = {r["doc_id"]: r["n_pieces"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 0 in out and not {12, 13, 14, 15} & set(out)
    assert all(n > 5 for n in out.values())
    clashing(spark, texts).limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
