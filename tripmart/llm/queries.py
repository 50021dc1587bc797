"""Queries that run the training-data operators with production settings on the tables in a data directory."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, size

from tripmart.llm.decontamination import flag_contaminated
from tripmart.llm.divergence import audit_sources
from tripmart.llm.filter_audit import audit_filters, evaluate_filters
from tripmart.llm.jaccard import SimilarityConfig, similarity_classes
from tripmart.llm.language import fit_language_identifier
from tripmart.llm.neighbours import search_by_dimension
from tripmart.llm.packing import pack_documents, with_checksums
from tripmart.llm.sharding import assign_shards, build_duplicate_links
from tripmart.llm.substring_dedup import remove_repeated_substrings
from tripmart.llm.surrogates import replace_personal_data
from tripmart.llm.tasks import sanitize_text
from tripmart.llm.toxicity import fit_toxicity_model
from tripmart.llm.url_filter import RULE_SCHEMA, classify_urls
from tripmart.llm.words import WORD_PATTERN
from tripmart.sources.tables import read_table

END_OF_DOCUMENT_ID = 1
SHARDS = 8
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

SURROGATE_KEY_SETTING = "spark.tripmart.surrogate.secret"
# Default key for reproducible trial runs. It is public, so its surrogates can be re-identified by brute force.
TRIAL_SURROGATE_KEY = "trial-key"


def get_surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY).encode()


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for model evaluation."""
    return expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, reporting the matched item and the extent of the overlap."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with 4-word shingle Jaccard similarity >= 0.85."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), SimilarityConfig(4, Fraction(85, 100))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_by_dimension(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    language = fit_language_identifier(docs.filter(~is_held_out())).predict()
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, RULE_SCHEMA).coalesce(1)
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating duplicate texts where capacity allows."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(doc_sizes, build_duplicate_links(docs), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, returning the new text and the surrogate spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_key(spark), spans="spans"
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("spans").alias("n_replaced"), "spans"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier, returning each document's word counts and a hash of the remainder."""
    deduplicated_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), spans="spans"
    )
    stats_df = deduplicated_df.select(
        "doc_id",
        regexp_extract_all(sanitize_text(), lit(WORD_PATTERN), 0).alias("kept"),
        expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start) AS n_removed"
        ),
    )
    return stats_df.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from other sources in the same language, and its ten most distinctive terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of the five quality filters removes under all 120 filter orderings."""
    filter_results = evaluate_filters(read_table(spark, data_dir, "documents"))
    return audit_filters(filter_results, read_table(spark, data_dir, "labels"))
