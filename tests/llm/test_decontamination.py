import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import decontamination
from meterloom.llm.decontamination import find_overlaps, flag_contamination
from meterloom.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_words,
    text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, frame, to_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(pattern: list, target: list, min_match: int) -> list[tuple]:
    """Compute the greedy string tiling by checking every pair of positions."""
    pattern, target, tiles = list(pattern), list(target), []
    while True:
        longest_match = (0, 0, 0)
        for i, j in (
            (i, j)
            for i in range(len(pattern))
            for j in range(len(target))
            if pattern[i] == target[j]
        ):
            n = 0
            while (
                i + n < len(pattern)
                and j + n < len(target)
                and pattern[i + n] == target[j + n]
            ):
                n += 1
            longest_match = max(longest_match, (i, j, n), key=lambda tile: tile[2])
        i, j, n = longest_match
        if n < min_match:
            return tiles
        tiles.append(longest_match)
        pattern[i : i + n], target[j : j + n] = ["marked here"] * n, [
            "marked there"
        ] * n


TOKEN_RUNS = st.lists(
    st.sampled_from([[0], [1], [2], [0] * 9, [0, 1] * 12, list(range(3, 50))]),
    max_size=7,
)


@given(TOKEN_RUNS, TOKEN_RUNS, st.integers(1, 6))
@settings(max_examples=300, deadline=None)
def test_rolling_hash_tiling_matches_brute_force(pattern, target, min_match):
    pattern = sum(pattern, [])
    target = sum(target, [])
    assert find_greedy_tiles(pattern, target, min_match) == brute_force_tiles(
        pattern, target, min_match
    )


def test_long_run_of_identical_tokens_yields_single_tile():
    assert find_greedy_tiles([1] * 5_000, [1] * 20_000, 4) == [(0, 0, 5_000)]


def test_overlaps_match_brute_force_tiling_of_all_pairs(spark):
    rng = random.Random(1)
    items = [generate_words(seed, 8 + 3 * seed) for seed in range(10)]
    texts = []
    for seed in range(80):
        item = rng.choice(items)
        boundaries = sorted({0, len(item), *rng.sample(range(len(item)), 3)})
        segments = [
            item[start:end]
            for start, end in zip(boundaries, boundaries[1:])
            if rng.random() < 0.75
        ]
        rng.shuffle(segments)
        texts.append(
            [
                word
                for segment in segments
                for word in segment + generate_words(100 + seed, rng.randrange(3))
            ]
        )

    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = sorted(brute_force_tiles(item, words, 4))
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    actual = find_overlaps(
        docs, frame(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    ).collect()
    assert (
        sorted((*row[:3], list(map(tuple, row.tiles))) for row in actual) == expected
        and 20 < len(expected) < 70
    )


def test_flags_reformatted_and_embedded_items_but_not_edge_case_rows(spark):
    item = text(1, 20)
    rows = [
        (1, re.sub(" ", ",\n", item.upper())),
        (2, f"{text(2, 20_000)} {item}"),
        (3, item),
        (3, item),
        *EDGE_CASE_ROWS,
    ]
    items = [
        (5, item),
        (5, item),
        (4, item),
        (None, "a row without an id"),
        (6, None),
        (7, ""),
        (8, "a repeated row"),
    ]
    flags_df = flag_contamination(
        make_documents(spark, rows),
        with_clashing_columns(frame(spark, ITEMS_SCHEMA, items)),
    )
    clean_rows = [
        (doc_id, False, 0, None, 0.0) for doc_id in (-7, 900, 901, 902, 903, 904)
    ]
    assert_rows_equal(
        flags_df, [(doc_id, True, 2, 4, 1.0) for doc_id in (1, 2, 3)] + clean_rows
    )


def test_common_phrase_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    phrase = "which of the following is"
    original_tile = decontamination._tile
    pair_counts = []
    monkeypatch.setattr(
        decontamination,
        "_tile",
        lambda pairs, size: pair_counts.append(pairs.count())
        or original_tile(pairs, size),
    )
    items = [(item_id, f"{phrase} {text(item_id, 12)}") for item_id in range(30)]
    docs = make_documents(
        spark,
        [
            items[0],
            *((doc_id, f"{phrase} {text(doc_id, 12)}") for doc_id in range(100, 130)),
        ],
    )
    assert to_sorted_rows(
        find_overlaps(docs, frame(spark, ITEMS_SCHEMA, items)), "doc_id", "item_id"
    ) == [(0, 0)] and pair_counts == [1]


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        make_documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, text(1, 9))])
    ).isEmpty()
    flags_df = flag_contamination(
        make_documents(spark, [(1, text(1, 9))]), frame(spark, ITEMS_SCHEMA, [])
    )
    assert to_sorted_rows(flags_df, "doc_id", "contaminated") == [(1, False)]
