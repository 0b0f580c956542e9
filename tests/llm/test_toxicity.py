"""Toxicity by compression. Texts are made up from syllables, insults included."""

import random

import pytest

from stockwise.llm import toxicity

SYLLABLES = ["lo", "ra", "min", "te", "sul", "ka", "ver", "no", "pi", "dan", "os", "er"]
INSULTS = ["zwubbelgok", "krixxlump", "fnordhagg"]


def texts(count, toxic, seed):
    source = random.Random(seed)
    for _ in range(count):
        words = ["".join(source.choices(SYLLABLES, k=source.randint(1, 4)))
                 for _ in range(source.randint(20, 200))]
        for at in range(0, len(words), 15 if toxic else len(words) + 1):
            if toxic:
                words[at] = source.choice(INSULTS)
        yield " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, 0) for t in texts(300, False, 1)] + [(t, 1) for t in texts(200, True, 2)]
    rows += [(None, 1), ("some text", None), ("", 0)]
    return toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_held_out_texts_are_told_apart(spark, model):
    rows = [(t, 0) for t in texts(200, False, 3)] + [(t, 1) for t in texts(200, True, 4)]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "text string, label int"), model)
    right = [r.predicted == r.label for r in found.collect()]
    assert sum(right) / len(right) > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_texts_are_scored(spark, model):
    long = " ".join(texts(2000, False, 5))
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "123 !!", 0.5), (4, long, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Score double")
    found = toxicity.score_toxicity(docs, model)
    assert found.columns == ["doc_id", "text", "score", "predicted"]
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[1] == scores[2] == scores[3] < 0.5
    assert scores[4] < 0.5


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.predicted_toxicity(docs, labels).collect()
    assert [(r.score, r.predicted) for r in rows] == [(0.0, 0), (0.0, 0)]
    assert toxicity.predicted_toxicity(docs.limit(0), labels).count() == 0
