"""Save/load round-trip tests for fitted models. All texts and sites are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from seatcast.llm.bloom_model import BloomLanguageModel
from seatcast.llm.kneser_ney import KneserNeyModel
from seatcast.llm.neighbours import VectorIndex
from seatcast.llm.url_templates import TemplateTree, TreeSettings
from seatcast.sources.storage import IncompleteOutputError
from tests.llm.corpora import random_prose
from tests.support import is_close, collect_sorted_tuples


@pytest.mark.parametrize("kind", [KneserNeyModel, BloomLanguageModel])
def test_language_model_round_trip_preserves_scores(spark, texts, tmp_path, kind):
    model = kind.fit(texts([random_prose(0, 80), random_prose(0, 40)]), order=2)
    model.save(str(tmp_path))
    loaded = kind.load(spark, str(tmp_path))
    test_df = texts([random_prose(0, 120), random_prose(1, 20), None])
    assert is_close(
        *(
            collect_sorted_tuples(lm.score(test_df).drop("text"))
            for lm in (loaded, model)
        )
    )


def test_vector_index_round_trip_preserves_neighbours(spark, frame, tmp_path):
    vectors = [(n, [1.0, n / 10, float(n % 7)]) for n in range(200)]
    embeddings_df = frame("vec_id bigint, embedding array<double>", vectors)
    index = VectorIndex.build(embeddings_df, degree=4)
    index.save(str(tmp_path))
    actual = collect_sorted_tuples(
        VectorIndex.load(spark, str(tmp_path)).search(embeddings_df, 3)
    )
    assert len(actual) == 600
    assert actual == collect_sorted_tuples(index.search(embeddings_df, 3))


def test_template_tree_round_trip_preserves_settings_and_verdicts(
    spark, frame, tmp_path
):
    crawl_rows = [
        (n, f"http://a.org/{'news' if n % 2 else 'tag'}/{n}", n % 2 == 1)
        for n in range(60)
    ]
    pages_df = frame("page_id bigint, url string, good boolean", crawl_rows)
    tree = TemplateTree.fit(pages_df, F.col("good"), TreeSettings(min_purity=0.7))
    tree.save(str(tmp_path))
    loaded = TemplateTree.load(spark, str(tmp_path))
    assert loaded.settings == tree.settings
    assert collect_sorted_tuples(loaded.judge(pages_df)) == collect_sorted_tuples(
        tree.judge(pages_df)
    )


def test_only_successful_save_overwrites_model(spark, tmp_path):
    model_dir = str(tmp_path)
    model = KneserNeyModel(spark.range(3), order=1, log_unknown=-1.0)
    with pytest.raises(IncompleteOutputError):
        KneserNeyModel.load(spark, model_dir)
    model.save(model_dir)
    failing_df = spark.range(1).filter(F.raise_error("cut off").isNull())
    with pytest.raises(Exception, match="cut off"):
        replace(model, weights=failing_df, order=2).save(model_dir)

    previous_model = KneserNeyModel.load(spark, model_dir)
    replace(previous_model, order=3).save(model_dir)
    assert (previous_model.order, previous_model.weights.count()) == (1, 3)
    assert KneserNeyModel.load(spark, model_dir).order == 3
    with pytest.raises(ValueError, match="holds no VectorIndex"):
        VectorIndex.load(spark, model_dir)
