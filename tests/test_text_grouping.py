"""Broker spellings and rejection reasons. All names and texts here are made up for the tests."""

import random
from collections import defaultdict

import pytest

from meterloom.analytics.rejections import _find_best_matches
from meterloom.queries.accounts import rejection_reason_topics
from meterloom.queries.cleaning import submissions_clean
from meterloom.queries.portfolio import broker_name_resolution
from tests.support import assert_rows_equal, to_sorted_rows, write_tables


def group_pairs(pairs) -> dict:
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return groups


def test_merges_name_variants_but_not_similar_firms(spark, tmp_path):
    firms = {
        "Marlowe Énergie": [
            "MARLOWE ENERGIE",
            "Marlowe Énergie, L.L.C.",
            "Marlowe",
            "Marlwe Énergie",
            "Malrowe Énergie",
        ],
        "Harlowe Énergie": ["harlowe énergie"],
        "Finch & Webb": ["Finch and Webb Inc."],
        "Northway Gas": [],
        "Northway Power": [],
        "Channel 41 Energy": [],
    }
    singletons = ["Northway", "Channel 4 Energy", "?"]
    raw_names = (
        [name for firm, variants in firms.items() for name in [firm] * 25 + variants]
        + singletons
        + [" "]
    )
    input_dir = write_tables(
        tmp_path, submissions=[{"account": "1", "broker": name} for name in raw_names]
    )
    result = broker_name_resolution(spark, input_dir)
    expected = {firm: {firm, *variants} for firm, variants in firms.items()} | {
        name: {name} for name in singletons
    }
    assert group_pairs(to_sorted_rows(result, "broker", "firm")) == expected
    relations = dict(to_sorted_rows(result, "broker", "relation"))
    actual_relations = [relations[name] for name in firms["Marlowe Énergie"]]
    assert actual_relations == ["styling", "styling", "abbreviation", "typo", "typo"]


def test_forward_filled_typo_does_not_become_canonical_name(spark, tmp_path):
    raw_names = ["Marlowe Energy"] * 3 + ["Marlwe Energy"] + [None] * 50
    input_dir = write_tables(
        tmp_path, submissions=[{"account": "1", "broker": name} for name in raw_names]
    )
    result = broker_name_resolution(spark, input_dir).select(
        "firm", "n_submissions", "firm_submissions"
    )
    assert_rows_equal(result, [("Marlowe Energy", 3, 54), ("Marlowe Energy", 51, 54)])


def test_each_sample_broker_name_resolves_to_one_firm(spark, data_dir):
    result = broker_name_resolution(spark, data_dir)
    broker_counts = (
        submissions_clean(spark, data_dir)
        .filter("broker != ''")
        .groupBy("broker")
        .count()
    )
    assert_rows_equal(result.select("broker", "n_submissions"), broker_counts)
    assert len(set(to_sorted_rows(result, "firm"))) < broker_counts.count()


def test_clusters_reasons_despite_different_wording_codes_and_remarks(spark, tmp_path):
    topics = {
        "Account not found": [
            "A76 - ACCOUNT NOT FOUND",
            "Account was not found (ref 5521)",
            "Account number not found",
            "Account number not found",
            "Account not found – meter room closed",
            "see note " * 2000 + "; account not found",
        ],
        "Account closed": ["Closed account", "R12: account is closing"],
        "Customer blocks release of history": [
            "Release of history blocked by the customer"
        ],
    }
    reasons = [
        text for topic, variants in topics.items() for text in [topic] * 5 + variants
    ] + ["Gremlins", " ", None]
    responses = [
        {"description": "Request REJECTED", "reason": text} for text in reasons
    ]
    responses += [
        {"description": label, "reason": "History follows"}
        for label in ("Accepted", "Accepted", None)
    ]
    responses += [
        {"description": None, "reason": "Account closed", "row_no": 0, "utility": name}
        for name in "UV"
    ]
    result = rejection_reason_topics(
        spark, write_tables(tmp_path, account_responses=responses)
    )
    expected = {topic: {topic, *variants} for topic, variants in topics.items()} | {
        "other": {"Gremlins"}
    }
    assert group_pairs(to_sorted_rows(result, "reason", "topic")) == expected
    assert (
        dict(to_sorted_rows(result, "topic", "topic_responses"))["Account closed"] == 8
    )
    assert sum(
        dict(to_sorted_rows(result, "topic", "topic_share")).values()
    ) == pytest.approx(1)


def test_sample_reasons_cluster_into_few_topics(spark, large_dir):
    rows = to_sorted_rows(rejection_reason_topics(spark, large_dir), "reason", "topic")
    assert len(group_pairs(rows)) <= 12 < len(rows) / 10
    assert all(topic.lower() in reason.lower() for reason, topic in rows)


def test_resolves_short_long_and_multi_word_names(spark, tmp_path):
    long_name = "The " + "Very " * 30 + "Long Energy Alliance"
    firms = {
        "Engie": ["Engi"],
        "North East Power Buying Group": ["North East Power Buying"],
        long_name: [long_name.replace("Long", "Lng")],
    }
    # A moderate difference in frequency is not enough evidence to merge short names.
    singletons = ["Apex"] * 9 + ["Ape"] + ["Enge"] * 5
    raw_names = [
        name for firm, variants in firms.items() for name in [firm] * 40 + variants
    ] + singletons
    input_dir = write_tables(
        tmp_path, submissions=[{"account": "1", "broker": name} for name in raw_names]
    )
    expected = {firm: {firm, *variants} for firm, variants in firms.items()} | {
        name: {name} for name in singletons
    }
    assert (
        group_pairs(
            to_sorted_rows(broker_name_resolution(spark, input_dir), "broker", "firm")
        )
        == expected
    )


def test_reasons_with_shared_prefix_keep_separate_topics_even_when_rare(
    spark, tmp_path
):
    reason_counts = {
        ("Utility says", "No such account on file"): 20_000,
        ("Utility says", "Name key does not match"): 45,
        ("Utility says", "Supplier not set up"): 45,
        ("Rejected", "Account closed"): 1,
        ("Rejected", "Service is unmetered"): 1,
    }
    texts = [
        ": ".join(clauses)
        for clauses, count in reason_counts.items()
        for _ in range(count)
    ]
    input_dir = write_tables(
        tmp_path,
        account_responses=[
            {"description": "Rejected", "reason": text} for text in texts
        ],
    )
    expected = [
        (f"{prefix}: {cause}", cause, count)
        for (prefix, cause), count in reason_counts.items()
    ]
    assert_rows_equal(
        rejection_reason_topics(spark, input_dir).select(
            "reason", "topic", "topic_responses"
        ),
        expected,
    )


def test_more_frequent_reasons_with_shared_words_do_not_split_topic(spark, tmp_path):
    expected = [
        ("No such account on file", "No such account on file", 700, 700, 700 / 1141),
        ("Service closed by owner", "Service closed by owner", 300, 300, 300 / 1141),
        ("Account closed", "Account closed", 100, 141, 141 / 1141),
        ("Account already closed", "Account closed", 40, 141, 141 / 1141),
        ("Account apparently closed", "Account closed", 1, 141, 141 / 1141),
    ]
    responses = [
        {"description": "Rejected", "reason": text}
        for text, _, count, *_ in expected
        for _ in range(count)
    ]
    assert_rows_equal(
        rejection_reason_topics(
            spark, write_tables(tmp_path, account_responses=responses)
        ),
        expected,
    )


def test_find_best_matches_agrees_with_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    weights = [1 / rank for rank in range(1, 31)]
    samples = sorted(
        {
            tuple(sorted(set(rng.choices(vocabulary, weights, k=rng.randint(1, 14)))))
            for _ in range(900)
        }
    )
    phrases = [
        (rng.choice([1, 1, 2, 3, 50]), " ".join(stems), set(stems)) for stems in samples
    ]
    stock_phrases = {
        node for count, node, _ in phrases if count > 1 or rng.random() < 0.2
    }
    expected = []
    for count, node, stems in phrases:
        matches = []
        for other_count, other, other_stems in phrases:
            overlap = len(stems & other_stems)
            jaccard = overlap / len(stems | other_stems)
            ranks_higher = (other_count, other) > (count, node)
            is_match = (
                jaccard > 0.5 and ranks_higher
                if node in stock_phrases
                else overlap >= 0.6 * len(other_stems)
            )
            if is_match and other in stock_phrases:
                matches.append((jaccard, other_count, other))
        if matches:
            expected.append((node, max(matches)[-1]))
    rows = [
        (count, node, sorted(stems), node in stock_phrases)
        for count, node, stems in phrases
    ]
    phrases_df = spark.createDataFrame(
        rows, "uses bigint, node string, stems array<string>, is_stock boolean"
    )
    assert_rows_equal(_find_best_matches(phrases_df), expected)
