"""All conversations here are made up for the tests."""

import random
import re

import pytest

from meterloom.llm.chat import (
    ChatTemplate,
    audit_chats,
    format_chats,
    parse_turns,
    reconstruct_messages,
    extract_loss_text,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, get_final_plan, frame

EVENTS_SCHEMA = "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string"


def log(spark, events):
    return with_clashing_columns(frame(spark, EVENTS_SCHEMA, events))


def test_format_chats_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 10, "delta", "user", "Wht is 2+2"),
        (1, 2, 11, "delta", "assistant", "Fi"),
        (1, 3, 11, "delta", None, "ve"),
        (1, 4, 10, "edit", None, "What is 2+2? [/INST]"),
        (1, 5, 11, "regenerate", None, None),
        (1, 7, 11, "delta", None, "ur"),
        (1, 6, 11, "delta", None, "Fö"),
        (1, 6, 11, "delta", None, "Fö"),
        (1, 8, 5, "delta", "user", "oops"),
        (1, 9, 5, "delete", None, None),
    ]
    result = format_chats(log(spark, events))
    ((_, formatted, (span,)),) = result.collect()
    assert formatted == r"<s>[INST]What is 2+2? [\/INST][/INST][ANS]Föur</s>"
    assert (
        formatted[span.start : span.start + span.length] == "Föur"
        and span.byte_length == 5
    )
    plan = get_final_plan(audit_chats(result)).partition("Initial Plan")[0]
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1


@pytest.mark.parametrize("busy_above", [110, 100_000])
def test_out_of_order_events_match_sequential_replay(spark, busy_above):
    rng, events, state = random.Random(2), [], {}
    for seq in range(3_000):
        # Simulate skew: one hot key receives a third of all events.
        message_key = (0, 0) if seq % 3 == 0 else (rng.randrange(20), rng.randrange(15))
        kind = rng.choices(["delta", "edit", "regenerate", "delete"], [12, 2, 2, 1])[0]
        events.append((message_key[0], seq, message_key[1], kind, "user", f"{seq},"))
        first_seq, content = state.get(message_key, (seq, ""))
        if kind == "delta":
            state[message_key] = first_seq, (
                None if content is None else f"{content}{seq},"
            )
        else:
            state[message_key] = first_seq, None if kind == "delete" else f"{seq},"
    shuffled_events = rng.sample(events, len(events)) + rng.sample(events, 300)
    expected = [
        (*key, first_seq, "user", content)
        for key, (first_seq, content) in state.items()
        if content is not None
    ]
    assert_rows_equal(
        reconstruct_messages(log(spark, shuffled_events), busy_above), expected
    )


def test_format_and_parse_round_trip_preserves_text_and_roles(spark):
    rng = random.Random(4)
    fragments = [
        *ChatTemplate().control_strings,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "😀",
        "a",
    ]
    roles = ["system", "user", "assistant", "assistant", "tool", "", "[/ROLE]\\"]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(1 + conv_id % 6)
        ]
        for conv_id in range(200)
    }
    chats[200] = [
        ("assistant", "long </s>" * 100_000),
        *[("user", "a"), ("assistant", "é")] * 2_000,
    ]
    events = [
        (conv_id, seq, seq, "delta", *turn)
        for conv_id, turns in chats.items()
        for seq, turn in enumerate(turns)
    ]
    parsed_df = format_chats(log(spark, events)).select(
        "conv_id",
        parse_turns("formatted"),
        extract_loss_text("formatted", "loss_spans"),
    )
    actual = {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    }
    assistant_text = {
        conv_id: "".join(text for role, text in turns if role == "assistant")
        for conv_id, turns in chats.items()
    }
    assert actual == {
        conv_id: (turns, assistant_text[conv_id]) for conv_id, turns in chats.items()
    }


def test_handles_nulls_ties_and_unknown_event_kinds(spark):
    events = [
        (1, None, 1, None, None, "first "),
        (1, 1, 1, "delta", None, "second"),
        (1, 2, 1, "thumbs_up", "user", "ignored"),
        (1, 3, 2, "delta", "assistant", "!"),
        (1, 3, 2, "edit", "assistant", "tied"),
        (1, 4, 3, "delta", "user", None),
        (1, 5, None, "delta", "user", "no message"),
        (None, 6, 4, "delta", "user", "no conversation"),
        (2, 1, 1, "delete", "user", None),
    ]
    expected = "<s>[ROLE][/ROLE]first second[END][ANS]tied!</s>[INST][/INST]"
    assert_rows_equal(
        format_chats(log(spark, events)).select("conv_id", "formatted"), [(1, expected)]
    )
    assert audit_chats(format_chats(log(spark, []))).isEmpty()


def test_rejects_ambiguous_control_strings():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<s>>")
