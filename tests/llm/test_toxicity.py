"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from meterlake.llm import toxicity
from meterlake.llm.arrays import RaggedArray
from meterlake.llm.positive_unlabelled import Examples, fit_weights, sigmoid
from meterlake.llm.toxicity import score_toxicity, text_features, train_toxicity
from tests.llm.corpora import documents, generate_text, collect_sorted_rows

# Made-up words used as placeholder insults.
INSULTS = ["grubwit", "pok", "zwäxhead", "mudwump", "kwyjibo", "vogbag"]


def append_insults(text, seed):
    return f"{text} {', '.join(random.Random(seed).sample(INSULTS, 2)).capitalize()}!"


def corpus(ids):
    """Generate (doc_id, text) rows, appending two insults to make every fourth document toxic."""
    texts = {n: generate_text(10 + n * 7 % 200, n) for n in ids}
    return [
        (n, text if n % 4 else append_insults(text, n)) for n, text in texts.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train with one in five toxic documents labelled, so most insults are in unlabelled text."""
    docs = documents(spark, corpus(range(1_200)))
    return train_toxicity(docs.where("doc_id % 20 = 0"), docs, prior=0.25)


def test_classifies_held_out_documents(spark, model):
    scored_df = score_toxicity(documents(spark, corpus(range(2_000, 2_400))), model)
    ids, scores, predicted = np.array(
        collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    ).T
    assert (predicted == (ids % 4 == 0)).mean() >= 0.99
    assert (
        (predicted == (scores >= 0.5)).all() and 0 <= scores.min() and scores.max() <= 1
    )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(200_000, 1)
    insult = append_insults("you", 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, append_insults(long_text, 1)),
    ]
    docs = documents(spark, [*rows, (6, insult), (6, insult), (None, insult, None)])
    scored_df = score_toxicity(docs, model)
    _, scores, predicted = zip(
        *collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    )
    assert predicted == (1, 0, 0, 0, 0, 1, 1, 1)
    assert scores[1:4] == (0, 0, 0) and scores[0] == scores[-1] == scores[-2]


def test_scores_text_with_invalid_utf8(spark, model):
    # Deliberately invalid UTF-8.
    text = lit(b"\xff\xe2 " + append_insults("you", 1).encode()).cast("string")
    assert spark.range(1).select(model.score(spark, text)).first()[0] > 0.5


def test_features_ignore_case_and_punctuation():
    features = text_features(pa.array(["zwäxhead", "“ZWÄXHEAD”###", "¿Zwäxhead—\n"]))
    assert list(features[0]) == list(features[1]) == list(features[2])


def test_training_sample_is_bounded_and_independent_of_duplicates_and_partitioning(
    spark, monkeypatch
):
    captured_labels = []
    monkeypatch.setattr(
        toxicity,
        "fit_weights",
        lambda *args: captured_labels.append(args[1]) or fit_weights(*args),
    )
    docs = documents(spark, [*corpus(range(800)), (None, None), (None, "no id")])
    baseline_model, repartitioned_model = (
        train_toxicity(df.where("doc_id % 4 = 0"), df, 0.25, 50, 300, max_features=4)
        for df in (docs, docs.union(docs).repartition(3))
    )
    assert [(labels.sum(), len(labels)) for labels in captured_labels] == [
        (50, 350)
    ] * 2
    assert len(baseline_model.vocabulary.hashes) == 4 and list(
        baseline_model.weights
    ) == list(repartitioned_model.weights)


@pytest.mark.parametrize("confirmed", ["false", "doc_id = 0"])
def test_predicts_non_toxic_when_too_few_positives(spark, confirmed):
    docs = documents(spark, corpus(range(8)))
    scored_df = score_toxicity(
        docs, train_toxicity(docs.where(confirmed), docs, prior=0.25)
    )
    assert collect_sorted_rows(scored_df, "predicted") == [(0,)] * 8


def test_negative_class_risk_stays_non_negative():
    # Each example has a unique feature, so an uncorrected fit would memorise the training set.
    is_positive = np.arange(200) < 40
    examples = Examples(RaggedArray(np.arange(200), np.arange(201)), np.ones((200, 1)))
    scores = sigmoid(
        examples.margins(fit_weights(examples, is_positive, 0.4, np.zeros(201)))
    )
    assert scores[~is_positive].mean() - 0.4 * scores[is_positive].mean() > -0.03
