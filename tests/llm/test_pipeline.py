from collections import Counter

import corpus_pipeline
from meterloom.toolkit.staging import stage
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_words, text
from tests.llm.test_toxicity import LABELS_SCHEMA, make_labelled_rows
from tests.support import frame, to_sorted_rows


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    make_documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    frame(spark, LABELS_SCHEMA, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    frame(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    labelled_rows = make_labelled_rows()
    item_words = generate_words(7, 24)
    injected_rows = [
        (1, f"{text(1, 200)} plonk"),
        (2, text(1, 200)),
        (3, text(1, 195)),
        (4, text(1, 200)),
        (
            5,
            " ".join(
                [*generate_words(5, 50), *item_words[12:], "and", *item_words[:12]]
            ),
        ),
    ]
    labels = [(doc_id, label) for doc_id, _, label in labelled_rows]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        labelled_rows + injected_rows + EDGE_CASE_ROWS,
        labels,
        [(0, " ".join(item_words))],
    )
    removed_ids_by_stage = {
        "toxicity": [1, *(doc_id for doc_id, label in labels if label)],
        "near_duplicates": [3, 4, 900, 901, 904, None],
        "decontamination": [5],
    }
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for stage_name, apply_filter in filter_stages:
        filtered_df = stage(apply_filter(spark, docs, corpus_dir), stage_name)
        before, after = Counter(to_sorted_rows(docs)), Counter(
            to_sorted_rows(filtered_df)
        )
        assert filtered_df.columns == docs.columns and after <= before
        assert Counter(row[0] for row in (before - after).elements()) == Counter(
            removed_ids_by_stage[stage_name]
        )
        docs = filtered_df
    assert sorted(
        set(to_sorted_rows(pack(spark, docs, corpus_dir), "doc_id"))
    ) == sorted(to_sorted_rows(docs, "doc_id"))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
