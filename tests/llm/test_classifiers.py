"""Tests for the language, quality and toxicity models: held-out accuracy, fitting and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metaferry.llm import jobs
from metaferry.llm.language import LanguageModel
from metaferry.llm.ordinal import SparseRows, fit_ordinal
from metaferry.llm.quality import QualityModel
from metaferry.llm.tables import read_table
from metaferry.llm.toxicity import ToxicityModel
from metaferry.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model
from metaferry.sources.local import create_local_dataframe
from tests.llm.corpus import SYLLABLES, documents, make_toxic_text, junk, prose
from tests.support import assert_rows_equal, get_explain_output

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"


def share(df, condition: str) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def collect_column(df, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def test_language_accuracy_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = jobs.identify_languages(spark, data_dir).join(docs_df, "doc_id")
    assert (
        share(
            predictions_df.where("held_out"),
            "lang_pred = lang AND score BETWEEN 0 AND 1",
        )
        > 0.97
    )


def test_language_model_handles_edge_case_texts(spark):
    train_rows = [
        (n, prose(n, 200, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    train_rows += [
        (100, None, "north"),
        (101, prose(1), None),
        (None, prose(1), "east"),
    ]
    train_rows.append((7, "123", "without letters"))
    model = LanguageModel.fit(
        create_local_dataframe(spark, train_rows * 2, DOCUMENTS_SCHEMA),
        docs_per_language=30,
    )
    assert model.dictionaries.keys() == SYLLABLES.keys()

    mixed_language_text = f"{prose(1, 2000, 'north')} {prose(2, 200_000, 'south')}"
    expected = {None: "und", "": "und", "12 !́": "und", mixed_language_text: "south"}
    expected |= {prose(99, 30, lang).upper(): lang for lang in SYLLABLES}
    predictions_df = model.predict(
        documents(spark, [*expected] * 2).withColumn("margin", F.lit("clash"))
    )
    assert collect_column(predictions_df, "lang_pred") == [*expected.values()] * 2
    assert "Exchange" not in get_explain_output(predictions_df)


def test_language_tie_is_undetermined(spark):
    model = LanguageModel(dict.fromkeys(["first", "second"], prose(1).encode()))
    predictions_df = model.predict(documents(spark, [prose(2)])).drop("doc_id", "text")
    assert_rows_equal(predictions_df, [("first", 0.0, True, "und")])


def test_language_model_handles_single_language_and_empty_input(spark):
    docs_df = create_local_dataframe(spark, [(1, prose(1), "north")], DOCUMENTS_SCHEMA)
    assert collect_column(LanguageModel.fit(docs_df).predict(docs_df), "lang_pred") == [
        "north"
    ]
    empty_model = LanguageModel.fit(docs_df.limit(0))
    assert collect_column(empty_model.predict(docs_df), "lang_best") == ["und"]
    assert empty_model.predict(docs_df.limit(0)).isEmpty()


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.hstack(model) == pytest.approx([0.7, *accuracies, *accuracies], abs=0.02)


def test_quality_predictions_match_unseen_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scored_df = jobs.score_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert share(scored_df.where("quality = 1"), "kept") > 0.99
    assert share(scored_df.where("quality = 0"), "kept") < 0.05


def test_quality_model_handles_edge_case_texts(spark):
    corpus = [*map(prose, range(300)), *map(junk, range(60)), None, ""]
    model = QualityModel.fit(documents(spark, corpus * 2), sample_size=400)
    expected = {None: False, "": False, " \n": False, "Hello.": True, prose(999): True}
    expected |= {junk(seed): False for seed in range(1000, 1005)}
    expected[f"{prose(1, 500)} {' '.join(map(junk, range(0, 5000, 5)))}"] = False
    docs_df = documents(spark, [*expected] * 2).withColumn(
        "quality_score", F.lit("clash")
    )
    assert collect_column(model.score(docs_df), "is_good") == [*expected.values()] * 2


@pytest.mark.parametrize("size", [0, 1, 100])
def test_quality_model_accepts_all_documents_in_clean_corpus(spark, size):
    model = QualityModel.fit(documents(spark, map(prose, range(size))))
    assert all(
        collect_column(model.score(documents(spark, map(prose, range(120)))), "is_good")
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2, 0.5, 0])
    thresholds = np.array([0, 1, 2.5])
    features = rng.poisson(0.5, (20_000, 3))
    grades = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        SparseRows(*features.nonzero(), features[features > 0], features.shape),
        grades,
        0.3,
    )
    assert np.hstack(model) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_toxicity_accuracy_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    model = ToxicityModel.fit(docs_df, labels_df.where("doc_id % 4 != 0"))
    scored_df = model.score(docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"))
    assert share(scored_df.where("toxic = 1"), "is_toxic") > 0.88
    assert share(scored_df.where("toxic = 0"), "is_toxic") < 0.015


@pytest.mark.parametrize("highest", [1, 3])
def test_severity_increases_with_insult_count_for_binary_and_ordinal_labels(
    spark, highest
):
    docs_df = documents(
        spark, [*(make_toxic_text(n, 3 * (n % 4)) for n in range(240)), None]
    )
    labels = [(n, min(n % 4, highest)) for n in range(241)]
    labels += [(1, 0), (2, None), (None, 1), (999, 1)]
    model = ToxicityModel.fit(
        docs_df.union(docs_df), create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    texts = [None, "", *(make_toxic_text(500 + n, 3 * n) for n in range(4))]
    texts.append(f"{'hello ' * 300_000}{make_toxic_text(9, 9).upper()}")
    scored_df = model.score(documents(spark, texts).withColumn("grade", F.lit("clash")))
    assert collect_column(scored_df, "grade") == [0, 0, 0, 1, 2, 3, 3]
    assert collect_column(scored_df, "severity") == pytest.approx(
        [0, 0, 0, 1, 2, 3, 3], abs=0.5
    )
    assert collect_column(scored_df, "is_toxic") == [False] * 3 + [True] * 4


def test_duplicate_toxic_documents_do_not_skew_term_selection(spark):
    texts = [make_toxic_text(n, 3 * (n % 2)) for n in range(200)] + [
        make_toxic_text(1, 3, 2000)
    ] * 100
    labels_df = create_local_dataframe(
        spark, [(n, int(n % 2 or n >= 200)) for n in range(300)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df, max_terms=30)
    held_out_df = documents(spark, [make_toxic_text(900, 3), prose(901, 2000)])
    assert collect_column(model.score(held_out_df), "is_toxic") == [True, False]


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_toxicity_model_handles_single_class_and_empty_labels(spark, labels, verdict):
    docs_df = documents(spark, [prose(1), None])
    model = ToxicityModel.fit(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert collect_column(model.score(docs_df), "is_toxic") == [verdict] * 2
    assert model.score(docs_df.limit(0)).isEmpty()
