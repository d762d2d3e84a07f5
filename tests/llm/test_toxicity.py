from pyspark.sql import functions as F

from meterloom.llm import toxicity
from meterloom.llm.corpus import read_table
from meterloom.llm.queries import toxicity_scores
from meterloom.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, frame, to_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ["grubwit", "snorkface", "plonk"]


def make_labelled_rows() -> list[tuple[int, str, int]]:
    """Build ``(doc_id, text, label)`` rows in which every fourth text contains an insult."""
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(1_000, 1_400)}
    return [
        (n, f"{text(n, 30)} {INSULTS[n % 3] * label} {text(-n, 9)}", label)
        for n, label in labels.items()
    ]


def test_detects_insults_at_any_position_and_keeps_edge_case_rows(spark):
    rows = make_labelled_rows()
    edge_case_labels = [
        (None, 1),
        (-7, 0),
        (900, 1),
        (901, None),
        (904, 0),
        (904, 0),
        (1_000, 0),
        (77, 1),
    ]
    labels = with_clashing_columns(
        frame(
            spark,
            LABELS_SCHEMA,
            [(doc_id, label) for doc_id, _, label in rows] + edge_case_labels,
        )
    )
    model = train_toxicity_model(make_documents(spark, rows + EDGE_CASE_ROWS), labels)

    toxic_rows = [
        (1, f"{text(1, 20_000)}, PLONK!"),
        (2, "grubwit"),
        (3, "grubwit snorkface grubwit"),
    ]
    docs = make_documents(spark, toxic_rows + EDGE_CASE_ROWS)
    predictions = score_toxicity(docs, model).toArrow()
    assert_rows_equal(
        predictions.select(["doc_id", "predicted"]),
        [(row[0], int(row in toxic_rows)) for row in toxic_rows + EDGE_CASE_ROWS],
    )
    scores = dict(to_sorted_rows(predictions, "doc_id", "score"))
    assert scores[-7] == scores[900] == 0 and 0.5 <= scores[2] < scores[3] < 1
    assert_rows_equal(drop_toxic(docs, model), make_documents(spark, EDGE_CASE_ROWS))


def test_training_samples_untruncated_texts_within_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda *texts_by_class: [texts.to_pylist() for texts in texts_by_class],
    )
    rows = make_labelled_rows()
    labels = frame(spark, LABELS_SCHEMA, [(doc_id, label) for doc_id, _, label in rows])
    toxic_texts, non_toxic_texts = train_toxicity_model(
        make_documents(spark, rows), labels, SampleLimits(5_000, 500_000, 50)
    )
    assert (
        4_500 < len("".join(toxic_texts).encode()) <= 5_000
        and len(non_toxic_texts) == 50
    )
    assert set(toxic_texts) <= {content for _, content, label in rows if label}


def test_predicts_non_toxic_when_training_data_lacks_a_class(spark):
    docs = make_documents(spark, [(1, "plonk")])
    for train_df, labels in ((docs, [(1, 1)]), (make_documents(spark, []), [])):
        model = train_toxicity_model(train_df, frame(spark, LABELS_SCHEMA, labels))
        assert_rows_equal(score_toxicity(docs, model), [(1, 0.0, 0)])
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.02
