"""Entity resolution for manually entered broker names.

``normalize_firm_name`` maps spellings that differ in case, accents, punctuation or legal form to the same
key. Each key is then linked to a more frequent key it is a typo of, or to a longer key it abbreviates.
Blocking avoids an all-pairs comparison: a key is only compared with the top-ranked key for each of its
signatures.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName
from meterloom.toolkit.graphs import connected_components
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage

# Legal entity suffixes that may follow a firm name.
LEGAL_FORMS = (
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "plc",
)

# Maps accented Latin letters to their ASCII base letters.
_PLAIN_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}

# Minimum frequency ratio between a name and a variant for the variant to count as a typo. Distinct firms often
# differ by one substituted character, but rarely by a missing one.
_MISSING_CHAR_FREQUENCY_RATIO = 2
_WRONG_CHAR_FREQUENCY_RATIO = 20

# One edit can easily turn a name below this length into another firm's, so multiply the ratio by this factor.
_SHORT_NAME, _SHORT_NAME_CAUTION = 6, 10


def normalize_firm_name(broker: ColumnOrName) -> Column:
    """Lowercase a name and strip accents, punctuation and legal form: ``Élan & Co., LLC`` becomes ``elan``."""
    folded = F.translate(
        F.lower(broker),
        "".join(_PLAIN_LETTERS) + ".'",
        "".join(_PLAIN_LETTERS.values()),
    )
    words = F.trim(
        F.regexp_replace(
            F.regexp_replace(folded, r"\p{M}", ""), r"[^\p{L}\p{N}]+(and )?", " "
        )
    )
    return F.regexp_replace(words, rf"( ({'|'.join(LEGAL_FORMS)}))+\z", "")


def resolve_firms(raw_submissions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Map each ``broker`` spelling to its canonical ``firm``, with submission counts for both.

    ``raw_submissions`` holds the brokers as entered and ``submissions`` holds them after forward fill.
    Matching uses only the raw frequencies; otherwise one typo at the top of a long RFP would outweigh the
    correct spelling. The canonical name is the most frequently entered spelling, and ``relation``
    describes how each spelling differs from it.
    """
    rows = raw_submissions.selectExpr("broker", "1 AS typed").unionByName(
        submissions.selectExpr("broker", "0 AS typed")
    )
    spellings = stage(
        rows.filter("broker != ''")
        .groupBy("broker")
        .agg(
            F.sum("typed").alias("times_typed"),
            F.expr("count_if(typed = 0) AS n_submissions"),
        )
        .withColumn(
            "node",
            F.coalesce(F.nullif(normalize_firm_name("broker"), F.lit("")), "broker"),
        ),
        "broker-spellings",
    )
    key_counts = spellings.groupBy("node").agg(F.sum("times_typed").alias("times"))
    components = connected_components(
        _match_typos(key_counts).unionByName(_match_abbreviations(key_counts))
    )
    clustered = join_skewed(spellings, components, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    sort_key = "struct(times_typed, length(node), broker NOT IN (lower(broker), upper(broker)), broker)"
    firms = clustered.groupBy("root").agg(
        F.expr(f"max_by(struct(broker, node), {sort_key}) AS firm"),
        F.sum("n_submissions").alias("firm_submissions"),
    )
    relation = (
        F.when(F.expr("broker = firm.broker"), "same")
        .when(F.expr("node = firm.node"), "styling")
        .when(
            F.expr(
                "startswith(firm.node, node || ' ') OR startswith(node, firm.node || ' ')"
            ),
            "abbreviation",
        )
        .otherwise("typo")
    )
    return join_skewed(clustered, firms, ["root"]).select(
        "broker",
        F.col("firm.broker").alias("firm"),
        relation.alias("relation"),
        "times_typed",
        "n_submissions",
        "firm_submissions",
    )


def _match_typos(key_counts: DataFrame) -> DataFrame:
    """Match each key to the most frequent key one edit away. Keys with different digits never match."""
    deletion_hash = "xxhash64(left(node, i - 1) || substr(node, i + 1))"
    signatures = F.expr(
        f"transform(sequence(1, length(node) + 1), i -> {deletion_hash})"
    )
    # Explode hashes rather than strings, so the data size stays linear in the name length.
    hashed = key_counts.withColumn("key", F.xxhash64("node"))
    exploded = hashed.select(
        "times",
        F.length("node").alias("size"),
        "key",
        F.explode(signatures).alias("signature"),
    )
    top_keys = exploded.groupBy("signature").agg(
        F.expr("max(struct(times, size, key)).key AS leader_key")
    )
    pairs = (
        join_skewed(exploded, top_keys, ["signature"])
        .filter("key != leader_key")
        .select("key", "leader_key")
        .distinct()
    )
    candidate_lookup = hashed.selectExpr(
        "key AS leader_key", "struct(times, length(node) AS size, node) AS leader"
    )

    name = F.col("node")
    candidate = F.col("leader.node")
    same_digits = F.regexp_replace(name, r"\D", "") == F.regexp_replace(
        candidate, r"\D", ""
    )
    is_anagram = F.sort_array(F.split(name, "")) == F.sort_array(F.split(candidate, ""))
    is_short = F.least(F.length(name), F.length(candidate)) < _SHORT_NAME
    freq_ratio = (
        F.col("leader.times")
        / F.col("times")
        / F.when(is_short, _SHORT_NAME_CAUTION).otherwise(1)
    )
    has_missing_char = (F.length(name) != F.length(candidate)) & (
        (freq_ratio >= _MISSING_CHAR_FREQUENCY_RATIO)
        | (F.col("times") == 1) & ~is_short
    )
    has_wrong_char = ((F.levenshtein(name, candidate, 1) == 1) | is_anagram) & (
        freq_ratio >= _WRONG_CHAR_FREQUENCY_RATIO
    )
    name_pairs = join_skewed(
        pairs.join(hashed, "key"), candidate_lookup, ["leader_key"]
    )
    typos = name_pairs.filter(same_digits & (has_missing_char | has_wrong_char))
    return typos.groupBy("node").agg(F.max("leader")["node"].alias("other"))


def _match_abbreviations(key_counts: DataFrame) -> DataFrame:
    """Match each key that is a word prefix of longer keys to the one with at least 2/3 of their occurrences."""
    prefixes = F.expr(
        "transform(sequence(1, regexp_count(node, ' ')), n -> xxhash64(substring_index(node, ' ', n)))"
    )
    hashed = key_counts.withColumn("key", F.xxhash64("node"))
    exploded = hashed.filter(F.col("node").contains(" ")).select(
        "key", "times", F.explode(prefixes).alias("opening")
    )
    expansions = exploded.groupBy("opening").agg(
        F.expr("max_by(key, times) AS key"),
        F.expr("3 * max(times) >= 2 * sum(times) AS clear"),
    )
    abbreviations = expansions.filter("clear").join(
        hashed.selectExpr("key AS opening", "node"), "opening"
    )
    return abbreviations.join(hashed.selectExpr("key", "node AS other"), "key").select(
        "node", "other"
    )
