"""Convert a chat event log to training text with a loss mask, using only built-in Spark functions.

An event has ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``. Its kind is one of:

``delta``       appends its text to the message, as in a streamed response
``edit``        replaces the message's text
``regenerate``  discards the response so far and restarts it with its own text, which is usually empty
``delete``      removes the message, unless an edit or a regeneration follows
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName, as_column
from meterloom.llm.corpus import null_to_empty
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage

EVENT_KINDS = ("delta", "edit", "regenerate", "delete")
HOT_CONVERSATION_THRESHOLD = 100_000

_MESSAGE_KEY = ["conv_id", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings for formatting a chat. Each entry of ``roles`` is (role, opening marker, closing marker).

    For any other role, the role name is written between the first two strings of ``other_role``, and the third
    closes the turn. Control strings must have at least two characters and no backslash, and the first character
    of one must not appear at a later position in any of them.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANS]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        reserved = {"\\", *(marker[:1] for marker in self.control_strings)}
        if any(
            len(marker) < 2 or marker[0] == "\\" or reserved & set(marker[1:])
            for marker in self.control_strings
        ):
            raise ValueError(
                "These control strings could not be told from escaped text."
            )

    @property
    def control_strings(self) -> list[str]:
        return [
            self.begin,
            *(marker for _, *markers in self.roles for marker in markers),
            *self.other_role,
        ]

    def escape(self, text: ColumnOrName) -> Column:
        """Double every backslash, and insert one after the first character of every control string."""
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: ColumnOrName) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reconstruct_messages(
    events: DataFrame, hot_threshold: int = HOT_CONVERSATION_THRESHOLD
) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``message_id``, ``seq`` of its first event, ``role``, ``text``.

    The log is shuffled once, by conversation, and rendering needs no further shuffle. To limit skew, a
    conversation with more than ``hot_threshold`` events first has its duplicate and superseded events
    dropped across many tasks.

    Duplicate events count once. For equal ``seq``, replacements sort before deltas and the text hash breaks
    remaining ties; a null ``seq`` sorts first. A null kind is treated as a delta and a null text as empty. The
    role is the first non-null one, or empty. Events with an unknown kind or a null in either id are ignored.
    """
    kind = F.coalesce("kind", F.lit("delta")).alias("kind")
    keyed_events = events.select(
        *_MESSAGE_KEY, "seq", "role", kind, null_to_empty("text").alias("text")
    ).dropna(subset=_MESSAGE_KEY)
    sort_key = F.struct(
        "seq",
        (F.col("kind") == "delta").alias("appends"),
        "kind",
        F.xxhash64("text").alias("tie"),
    )
    valid_events = keyed_events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        *_MESSAGE_KEY, sort_key.alias("moment"), "role", "text"
    )

    hot_conversations = stage(
        events.groupBy("conv_id").count().filter(F.col("count") > hot_threshold),
        "busy-conversations",
    )
    if not hot_conversations.isEmpty():
        compacted_events = _drop_superseded_events(
            join_skewed(valid_events, hot_conversations, ["conv_id"], "left_semi")
        )
        valid_events = join_skewed(
            valid_events, hot_conversations, ["conv_id"], "left_anti"
        ).unionByName(compacted_events)

    event_key = F.struct("message_id", "moment")
    is_duplicate = (
        F.lag(event_key)
        .over(Window.partitionBy("conv_id").orderBy("message_id", "moment"))
        .eqNullSafe(event_key)
    )
    text_chunks = F.collect_list(
        F.when(_is_current() & ~F.col("is_repeat"), F.struct("moment", "text"))
    )
    events_by_message = (
        valid_events.withColumn("is_repeat", is_duplicate)
        .withColumn(
            "replaced",
            _last_replacement(~F.col("is_repeat")).over(
                Window.partitionBy(*_MESSAGE_KEY)
            ),
        )
        .filter(~F.col("replaced.kind").eqNullSafe("delete"))
        .groupBy(*_MESSAGE_KEY)
    )
    return events_by_message.agg(
        F.min("moment")["seq"].alias("seq"),
        null_to_empty(_first_role()["role"]).alias("role"),
        F.array_join(F.sort_array(text_chunks)["text"], "").alias("text"),
    )


def render_turns(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each message as ``opening``, escaped ``body`` and ``closing``, with a ``trained`` flag.

    This needs no shuffle, and suits conversations that are too long to fit in a single value.
    """
    role = null_to_empty("role")
    opening = F.concat(
        F.lit(template.other_role[0]),
        template.escape(role),
        F.lit(template.other_role[1]),
    )
    closing = F.lit(template.other_role[2])
    for name, open_marker, close_marker in template.roles:
        opening = F.when(role == name, open_marker).otherwise(opening)
        closing = F.when(role == name, close_marker).otherwise(closing)
    return messages.select(
        *_MESSAGE_KEY,
        "seq",
        opening.alias("opening"),
        template.escape(null_to_empty("text")).alias("body"),
        closing.alias("closing"),
        (role == template.trained_role).alias("trained"),
    )


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the ``formatted`` text and ``loss_spans`` per ``conv_id``, ordering turns by ``seq``, then ``message_id``.

    A span covers the body of a trained turn. It has a zero-based ``start`` and a ``length`` in code points, and
    ``byte_start`` and ``byte_length`` in UTF-8 bytes. A conversation is a single value, so it must fit in one task.
    """
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("seq", "message_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn = F.concat("opening", "body", "closing")
    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        start = (
            length_fn(F.lit(template.begin))
            + F.coalesce(F.sum(length_fn(turn)).over(preceding_window), F.lit(0))
            + length_fn("opening")
        )
        span_fields += [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]
    turns_with_spans = render_turns(messages, template).withColumns(
        {"span": F.struct(*span_fields), "turn": turn}
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("span.start", "turn")))["turn"]
    return turns_with_spans.groupBy("conv_id").agg(
        F.concat(F.lit(template.begin), F.array_join(sorted_turns, "")).alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(F.when(F.col("trained"), F.col("span")))).alias(
            "loss_spans"
        ),
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct and render conversations. An empty log or a conversation with no messages left yields no rows."""
    return render_conversations(reconstruct_messages(events), template)


def parse_turns(
    formatted: ColumnOrName, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
    role_prefix, role_suffix, end_marker = map(re.escape, template.other_role)
    openings = "|".join(re.escape(open_marker) for _, open_marker, _ in template.roles)
    closings = "|".join(
        re.escape(close_marker) for _, _, close_marker in template.roles
    )
    pattern = f"(?s)(?:({openings})|{role_prefix}(.*?){role_suffix})(.*?)(?:{closings}|{end_marker})"

    def parse_turn(turn: Column) -> Column:
        role = template.unescape(F.regexp_extract(turn, pattern, 2))
        for name, open_marker, _ in template.roles:
            role = F.when(turn.startswith(open_marker), name).otherwise(role)
        return F.struct(
            role.alias("role"),
            template.unescape(F.regexp_extract(turn, pattern, 3)).alias("text"),
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 0), parse_turn)


def extract_loss_text(
    formatted: ColumnOrName,
    spans: ColumnOrName,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Return the text covered by a conversation's loss spans, unescaped and concatenated without a separator."""

    def slice_spans(encoded: Column) -> Column:
        return F.transform(
            spans,
            lambda span: encoded.substr(span["byte_start"] + 1, span["byte_length"]),
        )

    # Bind the bytes to a lambda argument so the text is encoded once rather than once per span.
    span_bytes = F.transform(F.array(as_column(formatted).cast("binary")), slice_spans)[
        0
    ]
    return template.unescape(F.array_join(span_bytes.cast("array<string>"), ""))


def audit_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text, to reconcile with the source."""
    parsed = conversations.select(
        "conv_id",
        "formatted",
        parse_turns("formatted", template).alias("turns"),
        extract_loss_text("formatted", "loss_spans", template).alias("trained"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _drop_superseded_events(events: DataFrame) -> DataFrame:
    """Keep only the distinct events that start a message, set its role or contribute to its final text."""
    message_summary = events.groupBy(*_MESSAGE_KEY).agg(
        F.min("moment").alias("opened"),
        _first_role()["moment"].alias("cast"),
        _last_replacement().alias("replaced"),
    )
    is_required = (
        _is_current()
        | (F.col("moment") == F.col("opened"))
        | (F.col("moment") == F.col("cast"))
    )
    return (
        join_skewed(events, message_summary, _MESSAGE_KEY)
        .filter(is_required)
        .select(*events.columns)
        .distinct()
    )


def _first_role() -> Column:
    return F.min(F.when(F.isnotnull("role"), F.struct("moment", "role")))


def _last_replacement(condition: Column | bool = True) -> Column:
    return F.max(F.when(~F.col("moment.appends") & condition, F.col("moment")))


def _is_current() -> Column:
    return F.isnull("replaced") | (F.col("moment") >= F.col("replaced"))
