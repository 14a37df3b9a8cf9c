"""Tests for the language, toxicity and quality classifiers, evaluated on held-out rows.

All sentences are synthetic.
"""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import append_parquet_file, make_dataframe, collect_sorted_tuples
from tests.llm.corpus import make_documents, junk, generate_prose
from tillwatch.llm import language, queries
from tillwatch.llm.language import fit_language_model, ngram_presence
from tillwatch.llm.quality_rules import fit_label_model, score_by_rules
from tillwatch.llm.site_quality import fit_quality_classifier, score_by_site
from tillwatch.llm.tables import DOCUMENTS, LABELS, is_held_out
from tillwatch.llm.toxicity import fit_toxicity_model
from tillwatch.llm.urls import first_folder_of, host_of

ALPHABETS = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ak", "ol", "im"),
    "cc": ("мы", "да", "旅"),
}


def held_out(predictions_df, labels_df):
    return (
        predictions_df.where("held_out").join(labels_df, "doc_id").toArrow().to_pandas()
    )


def collect_column_by_doc_id(df, column):
    return [value for _, value in collect_sorted_tuples(df, "doc_id", column)]


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    rows = held_out(queries.languages(spark, data_dir), DOCUMENTS.read(spark, data_dir))
    assert len(rows) > 200 and (rows.lang_pred == rows.lang).mean() > 0.98


def test_toxicity_accuracy_on_held_out_documents(spark, data_dir):
    rows = held_out(queries.toxicity(spark, data_dir), LABELS.read(spark, data_dir))
    assert ((rows.score >= 0.3) == rows.predicted).all()
    assert rows[rows.toxic == 1].predicted.mean() > 0.8
    assert rows[rows.toxic == 0].predicted.mean() < 0.05


def test_quality_accuracy_on_held_out_documents(spark, data_dir):
    labels = LABELS.read(spark, data_dir).selectExpr("doc_id", "quality = 1 AS good")
    rows = held_out(queries.site_quality(spark, data_dir), labels)
    assert rows[rows.good].kept.mean() > 0.98 and rows[~rows.good].kept.mean() < 0.1


def test_quality_rules_agree_with_unseen_labels(spark, data_dir):
    labels = LABELS.read(spark, data_dir).selectExpr("doc_id", "quality = 1 AS good")
    rows = (
        queries.rule_quality(spark, data_dir)
        .join(labels, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert rows.base_failed.equals(
        (rows.n_words < 10) | (5 * rows.n_repeat_words > rows.n_words)
    )
    assert not rows[rows.base_failed].kept.any()
    assert rows[rows.good & ~rows.base_failed].kept.mean() > 0.99
    assert rows[~rows.good].kept.mean() < 0.05


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    for table, column, wrong_label in ((DOCUMENTS, "lang", "zz"), (LABELS, "toxic", 1)):
        corrupted = F.when(is_held_out(), wrong_label).otherwise(F.col(column))
        append_parquet_file(
            tmp_path,
            table,
            collect_sorted_tuples(
                table.read(spark, data_dir).withColumn(column, corrupted)
            ),
        )
    for query in (queries.languages, queries.toxicity):
        scores = [
            collect_column_by_doc_id(query(spark, input_dir), "score")
            for input_dir in (data_dir, tmp_path)
        ]
        assert scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_distinguishes_languages_with_same_alphabet_using_full_text(spark):
    rows = [
        (generate_prose(n, 30, syllables), lang)
        for lang, syllables in ALPHABETS.items()
        for n in range(40)
    ]
    train_df = make_dataframe(
        spark, "text string, lang string", [*rows, (None, "dd"), ("text", None)]
    )
    model = fit_language_model(train_df, max_rows=60, landmarks=12)
    texts = [generate_prose("new", 5, syllables) for syllables in ALPHABETS.values()]
    text_with_foreign_prefix = generate_prose(
        1, 3_000, ALPHABETS["cc"]
    ) + generate_prose(2, 5_000, ALPHABETS["aa"])
    texts += ["1 " * 200_000 + texts[2], text_with_foreign_prefix, None, "", "12 + 3!"]
    predictions_df = model.predict(make_documents(spark, texts))
    assert collect_column_by_doc_id(predictions_df, "lang_pred") == [
        "aa",
        "bb",
        "cc",
        "cc",
        "aa",
        "und",
        "und",
        "und",
    ]


@pytest.mark.parametrize("count", [0, 1, 40, 41, 777])
def test_ngrams_are_independent_of_section_size(monkeypatch, count):
    text = generate_prose(count, count, ALPHABETS["cc"] + ALPHABETS["aa"]).encode()
    expected = np.bincount(*ngram_presence(text, 3))
    for passages_per_section in (1, 7):
        monkeypatch.setattr(language, "_SECTION_PASSAGES", passages_per_section)
        np.testing.assert_allclose(np.bincount(*ngram_presence(text, 3)), expected)


def test_ngram_extraction_uses_bounded_memory_on_long_text():
    text = generate_prose(1, 1_000).encode() * 1_000
    tracemalloc.start()
    feature_indices, _ = ngram_presence(text, 3)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(feature_indices) < 1_000 and peak_bytes < 16 * len(text)


def test_fit_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    rows = [(generate_prose(n, 4), ("aa", "bb")[n % 2]) for n in range(14)]
    model = fit_language_model(
        make_dataframe(spark, "text string, lang string", rows), ridge=0.5
    )
    ngram_sets = [set(ngram_presence(text.encode(), 3)[0].tolist()) for text, _ in rows]
    kernel = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets]
            for a in ngram_sets
        ]
    )
    targets = [1 if lang == "aa" else -1 for _, lang in rows]
    outputs = kernel @ np.linalg.solve(kernel + 0.5 * np.eye(len(rows)), targets)
    scores = collect_column_by_doc_id(
        model.predict(make_documents(spark, [text for text, _ in rows])), "score"
    )
    assert scores == pytest.approx((np.abs(outputs) + 1) / 2, abs=1e-3)


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(make_dataframe(spark, "text string, lang string", []))
    assert collect_sorted_tuples(
        model.predict(make_documents(spark, ["text"])), "lang_pred", "score"
    ) == [("und", 0)]


def test_identity_term_swapping_reduces_bias_and_still_flags_insults(spark):
    # Synthetic, deliberately biased training set: one identity term appears only in toxic examples.
    toxic_texts = [
        f"{generate_prose(n, 12)} The gay author is {('a twit', 'here')[n % 2]}."
        for n in range(40)
    ]
    neutral_texts = [
        f"{generate_prose(-n, 12)} The straight author is here, a lot."
        for n in range(160)
    ]
    labels = make_dataframe(spark, LABELS, [(n, None, int(n < 40)) for n in range(200)])
    test_df = make_documents(
        spark, ["My gay friend cooks.", "My straight friend cooks.", "You twit!"]
    )

    def fit_and_score(fairness):
        model = fit_toxicity_model(
            make_documents(spark, toxic_texts + neutral_texts),
            labels,
            fairness=fairness,
        )
        return collect_column_by_doc_id(model.score(test_df), "score")

    biased_scores = fit_and_score(0)
    fair_scores = fit_and_score(1)
    assert biased_scores[0] > 0.8 > 0.1 > biased_scores[1]
    assert (
        fair_scores[0] < 0.3 < fair_scores[2]
        and abs(fair_scores[0] - fair_scores[1]) < 0.05
    )


def test_label_sampling_preserves_base_rate_and_scoring_uses_full_text(spark):
    # Synthetic data: 10% of the texts are labelled toxic, and half of those contain no toxic term.
    texts = [
        f"{n:x}" + " twit" * (n % 20 == 0) + " calm" * (n % 7 * 90)
        for n in range(4_000)
    ]
    labels = make_dataframe(
        spark, LABELS, [(n, None, int(n % 10 == 0)) for n in range(4_000)]
    )
    model = fit_toxicity_model(make_documents(spark, texts), labels, max_rows=600)
    test_df = make_documents(spark, [None, "", "calm " * 100_000 + "twit " * 1_000])
    null_score, empty_score, toxic_suffix_score = collect_column_by_doc_id(
        model.score(test_df), "score"
    )
    assert 0.03 < null_score == empty_score < 0.08 and toxic_suffix_score > 0.5


def test_label_model_recovers_simulated_rule_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.95, 0.9, 0.8, 0.7, 0.6], [0.6, 0.9, 0.85, 0.95, 0.55]]
    )
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.right_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert model.right_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def test_single_weak_negative_vote_does_not_drop_document(spark):
    texts = [
        generate_prose("short", 8),
        *(generate_prose(n, 80) for n in range(300)),
        *map(junk, range(60)),
        " ",
    ]
    scored_df = score_by_rules(make_documents(spark, texts))
    assert -1 in collect_column_by_doc_id(scored_df, "votes")[0]
    assert collect_column_by_doc_id(scored_df, "kept") == [True] * 301 + [False] * 61


def test_quality_rules_keep_all_documents_in_clean_corpus(spark):
    scored_df = score_by_rules(
        make_documents(spark, [generate_prose(n, 20 + n) for n in range(100)])
    )
    assert all(collect_column_by_doc_id(scored_df, "kept"))


def test_borderline_text_uses_site_prior_and_sparse_sites_use_corpus_prior(spark):
    borderline_text = generate_prose("doubtful", 60).replace(" ", " | ", 5)
    train_texts = [*(generate_prose(n, 90) for n in range(40)), *map(junk, range(40))]
    train_texts += [generate_prose(n, 60).replace(" ", " | ", 5) for n in range(40)]
    labels = [(n, int(n < 40 or n >= 100), None) for n in range(120)]
    classifier = fit_quality_classifier(
        make_documents(spark, train_texts), make_dataframe(spark, LABELS, labels)
    )

    good_counts = {
        "good.example/a": 29,
        "mixed.example/news": 27,
        "mixed.example/spam": 3,
    }
    good_counts |= {"bad.example/a": 1}
    url_prefixes = [*good_counts, "tiny.example/a", "new.example/a"]
    pages = [(f"https://{prefix}/x", borderline_text) for prefix in url_prefixes] + [
        ("tiny.example/b/", junk(1))
    ]
    for prefix, count in good_counts.items():
        pages += [
            (f"{prefix}/{n}", generate_prose(n, 90) if n < count else junk(n))
            for n in range(30)
        ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs = make_dataframe(spark, "doc_id bigint, url string, text string", rows)
    scored_df = score_by_site(docs, classifier, host_of("url"), first_folder_of("url"))

    good, news, spam, bad, tiny, new = scored_df.orderBy("doc_id").take(6)
    assert (
        good.quality
        > news.quality
        > new.quality
        > tiny.quality
        > spam.quality
        > bad.quality
    )
    assert good.kept and not bad.kept
    assert new.quality == pytest.approx(new.text_score)
    assert bad.host_prior < 0.1 < 0.2 < tiny.host_prior < new.host_prior
    kept_by_host = dict(
        collect_sorted_tuples(
            scored_df.where("doc_id > 6 AND kept").groupBy("host").count()
        )
    )
    assert (kept_by_host["good.example"], kept_by_host["mixed.example"]) == (29, 30)
