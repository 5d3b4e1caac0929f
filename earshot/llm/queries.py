"""Queries that run the corpus operators with production settings on full tables in a data folder.

The folder contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding), each stored as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from earshot.cluster.sizes import repartition_small_input
from earshot.cluster.storage import create_scratch_folder
from earshot.llm.hyperminhash import SimilarityConfig
from earshot.llm.mixing import cycled_weights, plan_mix, count_sampled_words
from earshot.llm.near_duplicates import near_duplicate_groups
from earshot.llm.packing import pack_documents
from earshot.llm.quality_rules import assess_quality, fit_references
from earshot.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble, score_quality
from earshot.llm.token_counts import count_tokens, split_into_sections
from earshot.llm.token_store import read_token_store, write_token_store
from earshot.llm.tokenizing import ID_TYPE, vocabulary_path
from earshot.llm.vector_search import quantize, top_inner_products

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = cycled_weights([1, 2, 3])
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece within packed 2,048-token sequences."""
    return pack_for_training(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def pack_for_training(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents with end token id 0, and return each piece with its token ids and checksum."""
    pieces = pack_documents(
        documents, vocabulary_path(WORD_VOCABULARY, tokenizers), end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def section_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document's first sentence, body and last sentence."""
    documents = repartition_small_input(read_table(spark, folder, "documents"))
    vocabulary = vocabulary_path(BYTE_VOCABULARY, tokenizers)
    return count_tokens(documents, split_into_sections(col("text")), vocabulary)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a mix the same size as the corpus."""
    return count_sampled_words(
        plan_mix(
            repartition_small_input(read_table(spark, folder, "documents")),
            SOURCE_WEIGHTS,
        )
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, return the top 20 others by quantized inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def stored_token_ids(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write a token store with end token id 2, then read it back and summarize each document."""
    path = (create_scratch_folder(spark, "tokens") / "store").path
    documents = repartition_small_input(read_table(spark, folder, "documents"))
    write_token_store(
        documents, path, vocabulary_path(WORD_VOCABULARY, tokenizers), end_id=2
    )
    return read_token_store(spark, path).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality score and whether it was held out from training."""
    documents = repartition_small_input(read_table(spark, folder, "documents"))
    scored = score_quality(documents, quality_model(spark, folder), MIN_QUALITY_SCORE)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality classifier on the folder's labelled documents, with a 20% holdout."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    documents = repartition_small_input(read_table(spark, folder, "documents"))
    return fit_rule_ensemble(documents, labels.selectExpr("doc_id", "quality AS label"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and rule verdict."""
    documents = repartition_small_input(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(documents, fit_references(documents)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity over 3-word shingles."""
    documents = repartition_small_input(read_table(spark, folder, "documents"))
    return near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
