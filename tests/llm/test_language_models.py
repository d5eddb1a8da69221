"""Test both language models against reference formulas, and the perplexity filter on held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.llm import bloom, ngram_join
from seatcast.llm.bloom import BloomFilter, build_slice
from seatcast.llm.bloom_model import BloomLanguageModel
from seatcast.llm.kneser_ney import KneserNeyModel
from seatcast.llm.perplexity_filter import classify_by_perplexity
from tests.llm.corpora import make_edge_case_documents, words_of
from tests.support import is_close, sample_dir, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_markov_texts(seed: int, n_texts: int) -> list[str]:
    """Generate synthetic texts in which each word depends on the previous word."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        word_ids = [0]
        for _ in range(rng.randint(0, 40)):
            word_ids.append((7 * word_ids[-1] + int(rng.paretovariate(0.8))) % 1_000)
        texts.append(" ".join(f"W{word_id}" for word_id in word_ids[1:]))
    return texts


def extract_ngrams(text: str, order: int) -> list[tuple]:
    tokens = [*["<start> "] * (order - 1), *words_of(text), "<end> "]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def fit_reference_kneser_ney(train_texts: list[str], order: int):
    """Return a function that computes P(last word | context) using the recursive Kneser-Ney formula."""
    counts, levels = (
        Counter(ngram for text in train_texts for ngram in extract_ngrams(text, order)),
        [],
    )
    for _ in range(order):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [0] + [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        context_totals, backoff_mass = Counter(), defaultdict(float)
        for ngram, count in counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
        levels.insert(0, (counts, discounts, context_totals, backoff_mass))
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(levels[0][0]) + 1)
        counts, discounts, context_totals, backoff_mass = levels[len(ngram) - 1]
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        lower_order_prob = probability(ngram[1:])
        total = context_totals[ngram[:-1]]
        return (
            (discounted_count + backoff_mass[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    return probability


class TestKneserNey:
    @pytest.mark.parametrize("order", [1, 3])
    def test_perplexity_matches_reference_for_every_join_strategy(
        self, texts, order, monkeypatch
    ):
        train_texts = generate_markov_texts(0, 300)
        eval_texts = [
            *generate_markov_texts(1, 40),
            *train_texts[:5],
            "",
            "never seen at all",
        ]
        probability = fit_reference_kneser_ney(train_texts, order)
        vocabulary = {"<end> ", "unknown", *words_of(" ".join(train_texts))}
        context = ("<start> ", "W1")[3 - order :]
        assert sum(
            probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)

        log_probs_by_doc = [
            [math.log(probability(ngram)) for ngram in extract_ngrams(t, order)]
            for t in eval_texts
        ]
        expected = [
            (doc_id, len(log_probs), math.exp(-np.mean(log_probs)))
            for doc_id, log_probs in enumerate(log_probs_by_doc)
        ]
        model = KneserNeyModel.fit(texts(train_texts), order)
        columns = ("n_tokens", "perplexity")
        for max_hot_keys, max_filter_bytes in ((10**6, 10**6), (20, 10**6), (0, 0)):
            monkeypatch.setattr(ngram_join, "MAX_SCREEN_BYTES", max_filter_bytes)
            assert is_close(
                collect_sorted_tuples(
                    model.score(texts(eval_texts), max_hot_keys), "doc_id", *columns
                ),
                expected,
            )

    def test_skewed_lookups_of_rare_ngrams_preserve_perplexity(
        self, texts, monkeypatch
    ):
        model = KneserNeyModel.fit(texts(["seen only once"]))
        (expected,) = collect_sorted_tuples(
            model.score(texts(["seen only once"])), "perplexity"
        )
        monkeypatch.setattr(ngram_join, "WEIGHTS_PER_SHARD", 5)
        scored_df = model.score(texts(["seen only once"] * 1_000).repartition(6))
        assert is_close(
            collect_sorted_tuples(scored_df, "perplexity"), [expected] * 1_000
        )


class TestPerplexityFilter:
    @pytest.fixture
    def corpus(self, spark):
        return [
            spark.read.parquet(f"{sample_dir()}/{name}.parquet")
            for name in ("documents", "labels")
        ]

    def test_predictions_agree_with_held_out_labels(self, corpus):
        documents_df, labels_df = corpus
        predictions_df = classify_by_perplexity(
            documents_df, labels_df.where("doc_id % 3 > 0")
        )
        held_out_df = predictions_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        keep_rates = dict(
            collect_sorted_tuples(
                held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
            )
        )
        assert keep_rates[1] >= 0.9
        assert keep_rates[0] <= 0.3

    def test_keep_quantile_applies_per_language(self, corpus):
        predictions_df = classify_by_perplexity(
            *corpus, keep_quantile=0.4, max_trusted_documents=50
        )
        predictions_pdf = predictions_df.toPandas()
        assert predictions_pdf["trained_on"].sum() == 50
        assert list(predictions_pdf["kept"]) == list(
            predictions_pdf["perplexity"] <= predictions_pdf["threshold"]
        )
        assert predictions_pdf.groupby("lang")["kept"].mean().between(0.4, 0.45).all()

    def test_handles_edge_case_rows_with_noisy_or_missing_labels(
        self, frame, odd, no_documents
    ):
        labels_df = frame(
            LABELS_SCHEMA,
            [(1, 1), (1, 1), (3, 1), (6, 1), (6, 0), (7, None), (None, 1)],
        )
        predictions_pdf = classify_by_perplexity(odd, labels_df).toPandas()
        assert len(predictions_pdf) == len(make_edge_case_documents())
        assert predictions_pdf["perplexity"].between(1, 1e9).all()
        assert set(predictions_pdf.query("trained_on")["doc_id"]) == {1, 3}
        unlabeled_predictions_df = classify_by_perplexity(odd, frame(LABELS_SCHEMA, []))
        assert collect_sorted_tuples(
            unlabeled_predictions_df, "perplexity", "kept"
        ) == [(1, True)] * len(predictions_pdf)
        assert not classify_by_perplexity(no_documents, labels_df).collect()


class TestBloomModel:
    def test_filter_has_no_false_negatives_and_few_false_positives(self):
        keys = np.arange(100_000)
        bloom_filter = BloomFilter.of_slice(build_slice([keys, keys[:10]]))
        assert (
            bloom_filter.contains(keys).all()
            and bloom_filter.contains(keys[:10], variant=1).all()
        )
        assert bloom_filter.contains(keys, variant=2).mean() < 0.015

    @pytest.mark.parametrize("order", [2, 3])
    @pytest.mark.usefixtures("in_small_steps")
    def test_scores_match_reference_without_false_positives(
        self, texts, order, monkeypatch
    ):
        monkeypatch.setattr(bloom, "BITS_PER_KEY", 4_000)
        train_texts = generate_markov_texts(0, 200)
        eval_texts = generate_markov_texts(1, 20)
        counts = Counter(
            g for t in train_texts for n in (1, 2, 3) for g in extract_ngrams(t, n)
        )
        counts.update({("<start> ",) * n: len(train_texts) for n in (1, 2)})

        def quantized_count(ngram: tuple) -> float:
            return counts[ngram] and 1.5 * 2 ** int(math.log2(counts[ngram])) - 0.5

        unigrams = [
            ngram for ngram in counts if len(ngram) == 1 and ngram != ("<start> ",)
        ]

        def probability(ngram: tuple) -> float:
            if len(ngram) == 1:
                return (quantized_count(ngram) + 1) / (
                    sum(map(quantized_count, unigrams)) + len(unigrams) + 1
                )
            context_count = quantized_count(ngram[:-1])
            weight = 0.5 * context_count / (context_count + 100)
            return weight * quantized_count(ngram) / (context_count or 1) + (
                1 - weight
            ) * probability(ngram[1:])

        expected = [
            sum(math.log10(probability(g)) for g in extract_ngrams(t, order))
            for t in eval_texts
        ]
        scored_df = BloomLanguageModel.fit(texts(train_texts), order).score(
            texts(eval_texts)
        )
        assert is_close(
            collect_sorted_tuples(scored_df, "doc_id", "score"),
            list(enumerate(expected)),
        )

    def test_word_order_affects_scores_on_held_out_texts(self, texts):
        model = BloomLanguageModel.fit(texts(generate_markov_texts(0, 3_000)))
        held_out_texts = generate_markov_texts(1, 50)
        reversed_texts = [" ".join(text.split()[::-1]) for text in held_out_texts]
        forward_totals, reversed_totals = (
            model.score(texts(eval_texts), baseline=True)
            .toPandas()
            .sum(numeric_only=True)
            for eval_texts in (held_out_texts, reversed_texts)
        )
        assert forward_totals["base_score"] == pytest.approx(
            reversed_totals["base_score"]
        )
        assert (
            forward_totals["score"]
            > forward_totals["base_score"]
            > reversed_totals["score"]
        )

    def test_edge_case_scores_match_with_and_without_broadcast(
        self, odd, in_small_steps
    ):
        model = BloomLanguageModel.fit(odd.where("doc_id < 8"))
        broadcast_df = model.score(odd)
        sharded_df = model.score(odd, max_broadcast_bytes=0)
        columns = ("doc_id", "score", "shard", "text_key")
        assert collect_sorted_tuples(broadcast_df, *columns) == collect_sorted_tuples(
            sharded_df, *columns
        )

        def tokenize(text: str | None) -> list[tuple]:
            return extract_ngrams(
                re.sub("[A-Z]", lambda match: match[0].lower(), text or ""), 1
            )

        rows = make_edge_case_documents()
        train_texts = [
            text for doc_id, text, *_ in rows if doc_id is not None and doc_id < 8
        ]
        counts = Counter(token for text in train_texts for token in tokenize(text))
        smoothed_total = counts.total() + len(counts) + 1
        expected = [
            (
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((n + 1) / smoothed_total) for n in token_counts),
            )
            for token_counts in (
                [counts[token] for token in tokenize(row[1])] for row in rows
            )
        ]
        actual = collect_sorted_tuples(
            model.score(odd, baseline=True), "n_tokens", "n_known", "base_score"
        )
        assert is_close(actual, sorted(expected))

    def test_model_fit_on_empty_corpus_returns_zero_log_probability(
        self, texts, no_documents
    ):
        model = BloomLanguageModel.fit(no_documents)
        scored_df = model.score(texts(["a b", None]), baseline=True)
        assert collect_sorted_tuples(scored_df, "n_tokens", "base_score", "score") == [
            (1, 0, 0),
            (3, 0, 0),
        ]
        assert not model.score(no_documents, baseline=True).collect()
