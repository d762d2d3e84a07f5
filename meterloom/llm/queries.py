"""Queries that run the corpus operators with production settings on the full tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.corpus import assign_fold, read_table
from meterloom.llm.decontamination import flag_contamination
from meterloom.llm.html_templates import extract_articles
from meterloom.llm.jaccard_join import jaccard_join
from meterloom.llm.packing import pack_documents
from meterloom.llm.sharding import assign_shards
from meterloom.llm.suffix_tree import train_suffix_tree
from meterloom.llm.token_store import read_stored_keys, write_token_store
from meterloom.llm.tokenization import get_tokenizer_path
from meterloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from meterloom.llm.tree_scoring import score_documents
from meterloom.toolkit.folders import new_shared_folder

PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 2
NUM_SHARDS = 16
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each piece with its token IDs and their checksum."""
    pieces = pack_documents(
        docs, get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token sequences."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read each back by key and return its location and checksum."""
    store_dir = store_dir or new_shared_folder(spark, "token-store")
    tokenizer_path = get_tokenizer_path(STORE_VOCABULARY, tokenizer_dir)
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        store_dir,
        tokenizer_path,
        STORE_END_ID,
    )
    records = store.read(read_stored_keys(spark, store_dir))
    return records.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "shard",
        "offset",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards balanced by byte size, keeping identical texts adjacent."""
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page, removing the site's template boilerplate."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, holding out the labels of the test fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(
        docs, labels.filter(assign_fold() != TOXICITY_TEST_FOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (assign_fold() == TOXICITY_TEST_FOLD).alias("held_out")
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id", held_out, "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram model and a suffix tree, both trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold() == LANGUAGE_MODEL_TEST_FOLD
    tree = train_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(tree.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))
