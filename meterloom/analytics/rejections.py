"""Unsupervised clustering of the utilities' free-text rejection reasons into topics.

A reason is usually a stock phrase plus labels, codes and remarks. Each reason is split into clauses, and
each clause is normalized to a phrase (its set of word stems). A phrase that mostly co-occurs with rarer
ones is treated as a label. Of the remaining clauses, the one that most often appears alone is the cause.
Causes are then linked to similar, more frequent causes, and each connected component is a topic,
regardless of its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.amounts import total
from meterloom.functions.text import strip_space
from meterloom.toolkit.graphs import connected_components
from meterloom.toolkit.joins import hot_keys, join_skewed, salted_join
from meterloom.toolkit.ordering import first_by, last_by
from meterloom.toolkit.staging import stage

OTHER_TOPIC = "other"

# Words that carry no information about the cause. Negations are deliberately left out of this list.
STOP_WORDS = "a an and are at been by for has in is of on the this to was".split()
# Generic stems that introduce a cause without identifying it.
REJECTION_STEMS = "reject rejection deni declin refus error reason request".split()

_CLAUSE_DELIMITER_PATTERN = r"[\r\n:;()\[\]]|\.\s|\s\p{Pd}\s"
_WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{L}+(?![\p{L}\p{N}])"
_SUFFIX_PATTERN = r"(?<=\p{L}{3})(ing|ed|es|e|s)\z"

_SAME_TOPIC_JACCARD = 0.5
_MIN_PHRASE_COVERAGE = 0.6
_LABEL_SHARE = 0.8


def count_rejection_reasons(responses: DataFrame) -> DataFrame:
    """Count responses (``n_responses``) per rejection ``reason``, deduplicating shared and reloaded rows.

    A response with an unknown outcome counts as a rejection unless its reason appears in more acceptances
    than rejections.
    """
    is_rejected = F.col("description").rlike(
        r"(?i)reject|denied|declin|refus|not accept"
    )
    is_accepted = F.col("description").rlike(r"(?i)accept|approv")
    outcome = (
        F.when(is_rejected, "rejected")
        .when(is_accepted, "accepted")
        .otherwise("unknown")
        .alias("verdict")
    )
    deduplicated = (
        responses.filter(strip_space("reason") != "")
        .select("path", "row_no", "reason", outcome)
        .distinct()
    )
    count_aggs = [
        F.count_if(F.col("verdict") == name).alias(name)
        for name in ("rejected", "accepted", "unknown")
    ]
    reasons = deduplicated.groupBy("reason").agg(*count_aggs)
    return reasons.selectExpr(
        "reason", "rejected + IF(rejected >= accepted, unknown, 0) AS n_responses"
    ).filter("n_responses > 0")


def assign_topics(reasons: DataFrame) -> DataFrame:
    """Add each reason's ``topic``, named after its most frequent wording, and the topic's size and share.

    An unlabelled cause that occurs only once and has no similar cause is assigned to ``other``.
    """
    reasons = stage(reasons, "rejection-reasons")
    causes = stage(
        _select_cause_clauses(stage(_split_clauses(reasons), "reason-clauses")),
        "reason-causes",
    )
    topic_lookup = join_skewed(causes, _cluster_phrases(causes), ["stems"]).select(
        "reason", "topic"
    )
    assigned = stage(
        reasons.join(topic_lookup, "reason", "left").fillna({"topic": OTHER_TOPIC}),
        "reason-topics",
    )
    topic_counts = assigned.groupBy("topic").agg(
        F.sum("n_responses").alias("topic_responses")
    )
    share = F.col("topic_responses") / assigned.agg(F.sum("n_responses")).scalar()
    return join_skewed(assigned, topic_counts, ["topic"]).select(
        "reason", "topic", "n_responses", "topic_responses", share.alias("topic_share")
    )


def _split_clauses(reasons: DataFrame) -> DataFrame:
    """Return one row per reason and phrase (``stems``), with the phrase's first ``position`` and ``wording``."""
    words = F.array_except(
        F.regexp_extract_all(F.lower("clause"), F.lit(_WORD_PATTERN), 0),
        F.lit(STOP_WORDS),
    )
    stems = F.sort_array(
        F.array_distinct(
            F.transform(words, lambda word: F.regexp_replace(word, _SUFFIX_PATTERN, ""))
        )
    )
    clauses = reasons.select(
        "*",
        F.posexplode(F.split("reason", _CLAUSE_DELIMITER_PATTERN)).alias(
            "position", "clause"
        ),
    )
    stemmed = clauses.withColumns(
        {"stems": stems, "wording": strip_space("clause")}
    ).filter("size(stems) > 0")
    return first_by(
        stemmed, ["reason", "n_responses", "stems"], ["position"], "wording"
    )


def _select_cause_clauses(clauses: DataFrame) -> DataFrame:
    """Select the clause that states each reason's cause, and flag whether the reason is ``labelled``."""
    reason_window = Window.partitionBy("reason")
    with_counts = join_skewed(
        clauses,
        clauses.groupBy("stems").agg(F.sum("n_responses").alias("uses")),
        ["stems"],
    )
    has_rarer_phrase = F.col("uses") > F.min(
        F.when(F.col("uses") > 1, F.col("uses"))
    ).over(reason_window)
    meets_label_share = total(
        F.when(F.col("refined"), F.col("n_responses"))
    ) >= _LABEL_SHARE * F.max("uses")
    is_generic = F.size(F.array_except("stems", F.lit(REJECTION_STEMS))) == 0
    by_phrase = with_counts.withColumn("refined", has_rarer_phrase).groupBy("stems")
    label_flags = by_phrase.agg((meets_label_share | is_generic).alias("is_label"))

    context_cols = {
        "labelled": F.max("is_label").over(reason_window),
        "rivals": F.count_if(~F.col("is_label")).over(reason_window) - 1,
    }
    candidates = (
        join_skewed(clauses, label_flags, ["stems"])
        .withColumns(context_cols)
        .filter("NOT is_label")
    )
    candidates = stage(candidates, "cause-candidates")
    standalone_counts = candidates.groupBy("stems").agg(
        F.expr("sum(IF(rivals = 0, n_responses, 0)) AS uses_alone")
    )
    scored = join_skewed(candidates, standalone_counts, ["stems"]).withColumn(
        "earliness", -F.col("position")
    )
    return last_by(
        scored,
        ["reason"],
        ["uses_alone", "earliness"],
        "stems",
        "wording",
        "n_responses",
        "labelled",
    )


def _cluster_phrases(causes: DataFrame) -> DataFrame:
    """Cluster similar phrases and return each one's ``topic``, omitting clusters without a stock phrase."""
    wordings = causes.groupBy("stems", "wording").agg(
        F.sum("n_responses").alias("uses"), F.max("labelled").alias("labelled")
    )
    phrases = wordings.groupBy("stems").agg(
        F.sum("uses").alias("uses"),
        F.expr("max_by(wording, struct(uses, wording)) AS wording"),
        F.expr("sum(uses) > 1 OR max(labelled) AS is_stock"),
    )
    phrases = stage(
        phrases.withColumn("node", F.array_join("stems", " ")), "cause-phrases"
    )
    components = connected_components(_find_best_matches(phrases))
    clustered = phrases.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    topics = (
        clustered.filter("is_stock")
        .groupBy("root")
        .agg(F.expr("max_by(wording, struct(uses, wording)) AS topic"))
    )
    return join_skewed(clustered, topics, ["root"]).select("stems", "topic")


def _find_best_matches(phrases: DataFrame) -> DataFrame:
    """Match each phrase to the most similar stock phrase that ranks above it by frequency."""
    phrases = phrases.withColumn("id", F.unhex(F.md5("node")))
    pairs = _generate_candidate_pairs(phrases)
    for side in ("own", "known"):
        phrase_struct = F.struct("is_stock", "uses", "node", "stems").alias(side)
        pairs = join_skewed(
            pairs,
            phrases.select(F.col("id").alias(f"{side}_id"), phrase_struct),
            [f"{side}_id"],
        )
    overlap = F.size(F.array_intersect("own.stems", "known.stems"))
    jaccard = overlap / F.size(F.array_union("own.stems", "known.stems"))
    matches = pairs.filter("own < known").filter(
        _is_similar(overlap, F.size("own.stems"), F.size("known.stems"))
    )
    best_match = F.max_by("known.node", F.struct(jaccard, "known"))
    return matches.groupBy(F.col("own.node").alias("node")).agg(
        best_match.alias("other")
    )


def _generate_candidate_pairs(phrases: DataFrame) -> DataFrame:
    """Return candidate pairs of a phrase (``own_id``) and a stock phrase (``known_id``), with no false negatives.

    Uses prefix filtering: with stems ordered rarest first, a pair is found through its first shared stem.
    A stem qualifies only if both phrases have enough stems left from that position to meet the threshold.
    """
    phrase = F.struct("is_stock", "uses", F.size("stems").alias("size"), "id").alias(
        "phrase"
    )
    phrase_stems = phrases.select(phrase, F.explode("stems").alias("stem"))
    shared_stems = phrase_stems.groupBy("stem").count().filter("count > 1")
    remaining = F.row_number().over(
        Window.partitionBy("phrase.id").orderBy(F.desc("count"), "stem")
    )
    ranked = join_skewed(phrase_stems, shared_stems, ["stem"]).select(
        "stem", "phrase.*", remaining.alias("remaining")
    )
    ranked = stage(ranked, "phrase-stems")

    def build_join_side(name: str, condition: Column) -> DataFrame:
        return ranked.filter(condition).select(
            "stem", F.struct(*ranked.drop("stem").columns).alias(name)
        )

    in_prefix = F.col("remaining") >= min(
        _SAME_TOPIC_JACCARD, _MIN_PHRASE_COVERAGE
    ) * F.col("size")
    # Non-stock phrases skip the prefix filter: any of their stems can cover a stock phrase, whatever their size.
    left = build_join_side("own", in_prefix | ~F.col("is_stock"))
    right = build_join_side("known", in_prefix & F.col("is_stock"))
    stem_counts = (
        left.groupBy("stem")
        .count()
        .join(right.groupBy("stem").agg(F.count("*").alias("n_known")), "stem")
    )
    hot_stems = hot_keys(stem_counts, ["stem"], "count", "n_known")
    return (
        salted_join(left, right, ["stem"], hot_stems, ["own"])
        .filter("own.id != known.id AND own.uses <= known.uses")
        .filter(
            _is_similar(
                F.least("own.remaining", "known.remaining"),
                F.col("own.size"),
                F.col("known.size"),
            )
        )
        .selectExpr("own.id AS own_id", "known.id AS known_id")
        .distinct()
    )


def _is_similar(overlap: Column, own_size: Column, known_size: Column) -> Column:
    """Check similarity from ``overlap`` shared stems: Jaccard if ``own`` is a stock phrase, else containment."""
    jaccard = overlap / (own_size + known_size - overlap)
    covers_known = overlap >= _MIN_PHRASE_COVERAGE * known_size
    return F.when(F.col("own.is_stock"), jaccard > _SAME_TOPIC_JACCARD).otherwise(
        covers_known
    )
