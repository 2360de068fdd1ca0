"""Queries that run each corpus operator with its production settings on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.llm.corpus import read_corpus_table, read_documents
from courtbook.llm.exact_dedup import find_exact_duplicates
from courtbook.llm.jaccard_join import find_near_duplicates
from courtbook.llm.length_buckets import pack_batches
from courtbook.llm.line_crf import LineModel, fit_line_model, score_quality
from courtbook.llm.line_dedup import remove_common_blocks
from courtbook.llm.mixing import mix_sources
from courtbook.llm.quality_rules import apply_quality_rules
from courtbook.llm.suffix_dedup import remove_repeated_passages
from courtbook.llm.token_counts import count_tokens
from courtbook.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Hold out a third of the documents to evaluate the classifier.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 3 <=> 1"
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_documents(spark, folder))


def length_bucket_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into batches of sequences, bucketed by length to reduce padding."""
    return pack_batches(read_documents(spark, folder), CONTEXT_TOKENS)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents."""
    return remove_common_blocks(read_documents(spark, folder)).withColumnRenamed(
        "n_removed", "n_removed_lines"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the source mix samples from each document."""
    return mix_sources(read_documents(spark, folder), SOURCE_WEIGHTS).usage()


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's matching URL rule and whether the page is allowed."""
    return apply_url_rules(
        read_corpus_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return apply_quality_rules(read_documents(spark, folder)).selectExpr(
        "doc_id",
        *count_cols,
        f"{base_failed} AS base_failed",
        f"kept AND NOT ({base_failed}) AS kept",
        "failed",
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that appear in earlier documents."""
    return remove_repeated_passages(read_documents(spark, folder)).withColumnRenamed(
        "n_removed", "n_removed_words"
    )


def fit_quality_model(docs: DataFrame, folder: str) -> LineModel:
    """Fit the quality classifier on the folder's labels, excluding the holdout set."""
    return fit_line_model(
        docs,
        read_corpus_table(docs.sparkSession, folder, "labels").filter(
            f"NOT ({HOLDOUT_CONDITION})"
        ),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    model = fit_quality_model(read_corpus_table(spark, folder, "documents"), folder)
    return score_quality(read_documents(spark, folder), model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_documents(spark, folder), TOKENIZER)
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")
