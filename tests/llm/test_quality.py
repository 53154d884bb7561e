import numpy as np
import pytest

from strongroom.llm import queries
from strongroom.llm.quality import QualityModel, drop_low_quality, score_quality
from tests.llm.support import make_edge_case_rows, make_documents
from tests.support import assert_rows_equal, collect_rows, table


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return queries.read(spark, str(corpus), "documents")


@pytest.fixture(scope="module")
def model(spark, corpus, docs):
    """Train on a third of the labels, chosen to include every type of low-quality document."""
    train_labels_df = queries.read(spark, str(corpus), "labels").where("doc_id % 3 = 1")
    return QualityModel.fit(docs, train_labels_df, per_exchange=200)


def test_held_out_scores_are_accurate_and_calibrated(docs, model, labels):
    scores = dict(collect_rows(score_quality(docs, model), "doc_id", "score"))
    held_out = [
        (scores[key], row["quality"]) for key, row in labels.items() if key % 3 != 1
    ]
    y_score, y_true = np.array(held_out).T
    assert np.mean(y_score[y_true == 1] >= 0.5) >= 0.98
    assert np.mean(y_score[y_true == 0] < 0.5) >= 0.9
    assert np.mean((y_score - y_true) ** 2) <= 0.02


def test_co_training_adds_pseudo_labels_to_both_views_each_round(model):
    assert all(400 < count <= 600 for count in model.pseudo_labels.values())


def test_edge_case_rows_are_scored_on_full_text(model, texts, labels):
    high_quality_text = max(
        (texts[key] for key, row in labels.items() if row["quality"]), key=len
    )
    rows = [
        *make_edge_case_rows(high_quality_text + " BUY!!" * 100_000),
        (100, high_quality_text),
    ]
    scored_rows = collect_rows(score_quality(make_documents(rows), model))
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for row in scored_rows for score in row[1:4]
    )
    by_key = {key: rest for key, *rest in scored_rows}
    assert by_key[-1] == by_key[0] and by_key[100][-1] and not by_key[-3][-1]
    filtered_df = drop_low_quality(make_documents(rows), model)
    assert filtered_df.columns == make_documents(rows).columns
    assert_rows_equal(
        filtered_df.select("doc_id"), [row[:1] for row in scored_rows if row[-1]]
    )


def test_keeps_all_rows_when_no_labels_are_valid():
    rows = make_edge_case_rows("long " * 1_000)
    labels_df = table(
        "doc_id long, quality int", [(1, 0), (1, 1), (2, None), (None, 0), (3, 7)]
    )
    scored_df = score_quality(
        make_documents(rows), QualityModel.fit(make_documents(rows), labels_df)
    )
    assert_rows_equal(
        scored_df.select("doc_id", "score", "keep"),
        [(key, 0.5, True) for key, _ in rows],
    )
