"""Test the five-stage pipeline from raw documents to token IDs."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_prose
from tests.support import get_file_mtimes, collect_sorted_tuples


def test_each_stage_consumes_previous_stage_output(spark, frame, tmp_path):
    # Synthetic documents with navigation boilerplate, low-quality text, duplicates and a shared passage.
    article = random_prose(0, 200)
    passage = random_prose(1, 60)
    docs_by_id = {
        1: ("a", f"Home | News | Contact\n{article}"),
        2: ("a", random_prose(2, 50).upper()),
        3: ("b", article),
        4: ("b", f"{article}\nOne more line."),
        5: ("b", f"{random_prose(3, 40)}\n{passage}"),
        6: ("c", f"{passage}\n{random_prose(4, 300)}"),
        7: ("c", passage),
    }
    rows = [
        (doc_id, text, "en", source, len(text))
        for doc_id, (source, text) in docs_by_id.items()
    ]
    documents_df = frame(DOCUMENTS_SCHEMA, rows)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    cleaned_df, doc_deduped_df, passage_deduped_df, mixed_df, _ = stage_dfs

    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    assert all(df.where("n_chars != length(text)").isEmpty() for df in stage_dfs[:-1])
    assert collect_sorted_tuples(cleaned_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]
    assert collect_sorted_tuples(doc_deduped_df, "doc_id") == [(1,), (5,), (6,), (7,)]
    assert collect_sorted_tuples(passage_deduped_df, "doc_id", "text") == [
        (1, article),
        (5, docs_by_id[5][1]),
        (6, random_prose(4, 300)),
    ]
    assert (
        collect_sorted_tuples(mixed_df, "doc_id")
        == collect_sorted_tuples(result_df, "doc_id")
        == [(1,), (5,), (5,), (6,)]
    )
    assert result_df.where("n_tokens = size(token_ids) and n_tokens > 100").count() == 4

    mtimes_before_resume = get_file_mtimes(tmp_path / "out")
    corpus_pipeline.main(
        ["--input", str(tmp_path), "--output", f"{tmp_path}/out", "--resume"]
    )
    assert mtimes_before_resume.items() <= get_file_mtimes(tmp_path / "out").items()
    yields_df = spark.read.parquet(f"{tmp_path}/out/yields").where("source = 'c'")
    assert collect_sorted_tuples(yields_df, "step", "n_rows", "size", "unit") == [
        *((step, 2, 420, "words") for step in (0, 1, 2)),
        *((step, 1, 300, "words") for step in (3, 4)),
        (5, 1, result_df.where("doc_id = 6").first().n_tokens, "tokens"),
    ]


def test_interrupted_run_resumes_unless_input_changed(
    spark, texts, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name: str):
        def passthrough(spark, docs, sf_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise InterruptedError(name)
            return docs

        return name, passthrough

    def run_pipeline(resume: bool) -> tuple[list, list]:
        started_stages.clear()
        result_df = corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out", resume=resume
        )
        return started_stages, collect_sorted_tuples(result_df, "text")

    stage_names = ["first", "second", "third"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, stage_names)))
    texts(["old"]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InterruptedError):
        run_pipeline(resume=True)
    failing_stages.clear()
    assert run_pipeline(resume=True) == (stage_names[1:], [("old",)])
    assert run_pipeline(resume=False) == (stage_names, [("old",)])
    texts(["new"]).write.parquet(f"{tmp_path}/documents.parquet", mode="overwrite")
    assert run_pipeline(resume=True) == (stage_names, [("new",)])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage, odd, no_documents):
    result_pdf = stage(spark, odd, "").toPandas()
    assert (
        set(result_pdf["kept"])
        == set(result_pdf["row"])
        == set(result_pdf["dotted.name"])
        == {"mine"}
    )
    assert stage is corpus_pipeline.tokenize or list(result_pdf) == odd.columns
    assert not stage(spark, no_documents, "").collect()
