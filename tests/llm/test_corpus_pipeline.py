"""The corpus stages on made-up documents, and a run that is stopped and started again."""

import os

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, scratch_dir, words):
    passage = " ".join(words(60, seed=1))
    texts = [" ".join(words(80, seed)) for seed in range(10, 130)]
    # Copies, a shared passage, junk made up of signs, and documents without words.
    texts += [texts[0], texts[0] + " end", f"{texts[1]} {passage}", f"{texts[2]} {passage}", "#$%& " * 50, "", None]
    rows = [(i, t, "en", "abc"[i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = corpus_pipeline.drop_low_quality(spark, docs, folder).checkpoint()
    assert {r.doc_id for r in judged.collect()} == set(range(124))
    single = corpus_pipeline.drop_near_duplicates(spark, judged, folder).checkpoint()
    assert len({0, 120, 121} & {r.doc_id for r in single.collect()}) == 1 and single.count() == 122
    cut = corpus_pipeline.drop_repeated_passages(spark, single, folder)
    # These two share one passage with each other and the rest with documents 1 and 2.
    assert {r.doc_id for r in cut.collect()} == {r.doc_id for r in single.collect()} - {1, 2, 122, 123} and cut.columns == docs.columns


def test_a_stopped_run_goes_on(spark, folder, monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    ran = []

    def counted(name, stage):
        def call(spark, docs, data_dir):
            ran.append(name)
            if name == "source mix" and ran.count(name) == 1:
                raise InterruptedError
            return stage(spark, docs, data_dir)

        return name, call

    stages = [counted(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder)
    assert corpus_pipeline.run(spark, folder).count() > 100
    names = [name for name, _ in stages]
    assert ran == names[:4] + names[3:]
