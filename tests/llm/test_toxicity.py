import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strongroom.llm import queries
from strongroom.llm.deobfuscation import deobfuscate
from strongroom.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_rows, make_documents
from tests.support import assert_rows_equal, collect_rows, table

# Synthetic test data: obfuscated insults mapped to their deobfuscated forms.
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "L0$3R!!!": "loser",
    "c1own": "clown",
    "w0rth1e55": "worthless",
    "the s t u p i d and": "the stupid and",
    "m.o.r.o.n": "moron",
    "t - r - 4 - 5 - h": "trash",
    "scuuuuuummmm": "scum",
    "worthlesssss": "worthless",
    "pathetiic": "pathetic",
    "ｉｄｉｏｔ": "idiot",
    "disgus\u200bting": "disgusting",
}


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs_df, labels_df = (
        queries.read(spark, str(corpus), name) for name in ("documents", "labels")
    )
    return ToxicityModel.fit(docs_df, labels_df)


def test_deobfuscate_restores_original_words(model):
    deobfuscated = deobfuscate(
        pa.array(list(OBFUSCATION_CASES)), model.spelling
    ).to_pylist()
    assert (
        dict(zip(OBFUSCATION_CASES, map(str.strip, deobfuscated), strict=True))
        == OBFUSCATION_CASES
    )


def test_deobfuscate_preserves_plain_words(model):
    plain_texts = pa.array(["It is a the, of to in! On 2024.", "", " "])
    assert deobfuscate(plain_texts, model.spelling).to_pylist() == [
        "it is a the of to in on ",
        "",
        "",
    ]


def test_deobfuscate_does_not_truncate_long_words(model):
    word = "森の中" * 50_000
    assert (
        deobfuscate(pa.array([word]), model.spelling)[0].as_py().replace(" ", "")
        == word
    )


def test_deobfuscate_is_independent_of_batching(model, texts):
    batch = [*EDGE_CASE_TEXTS, *OBFUSCATION_CASES, *list(texts.values())[:20]]
    unbatched_results = [
        deobfuscate(pa.array([text]), model.spelling)[0].as_py() for text in batch
    ]
    assert deobfuscate(pa.array(batch), model.spelling).to_pylist() == unbatched_results


def test_obfuscated_and_plain_insults_score_equally_after_long_prefix(model):
    filler = "And the with that from this. " * 20_000
    plain, obfuscated = (
        " with ".join(words)
        for words in (OBFUSCATION_CASES.values(), OBFUSCATION_CASES)
    )
    rows = enumerate([filler, filler + plain, filler + obfuscated, None, ""])
    scores = dict(
        collect_rows(score_toxicity(make_documents(rows), model), "doc_id", "score")
    )
    assert scores[1] == scores[2] > 0.9
    assert scores[3] == scores[4] <= scores[0] < 0.1


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    sum_exprs = map(F.sum, ["toxic", "predicted", col("toxic") * col("predicted")])
    actual_positives, predicted_positives, true_positives = labelled_df.agg(
        *sum_exprs
    ).first()
    assert (
        true_positives >= 0.85 * actual_positives
        and true_positives >= 0.9 * predicted_positives
    )


@pytest.mark.parametrize(
    "given", [[], [(3, 1), (3, 0), (4, None), (None, 1), (5, 0), (-2, 0)]]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(given):
    rows = make_edge_case_rows("1" * 50_000) if given else []
    model = ToxicityModel.fit(
        make_documents(rows), table("doc_id long, toxic int", given)
    )
    predictions_df = score_toxicity(make_documents(rows), model).drop("score")
    assert_rows_equal(predictions_df, [(key, 0) for key, _ in rows])
