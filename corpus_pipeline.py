"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training batches.

Each stage takes the Spark session, the previous stage's full output, and the corpus table directory.
All stages except the last return document rows and preserve any extra columns, regardless of name.
Every stage processes untruncated text, accepts null ids and duplicate rows, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from courtbook.llm.corpus import read_documents
from courtbook.llm.exact_dedup import drop_exact_duplicates
from courtbook.llm.jaccard_join import drop_near_duplicates
from courtbook.llm.length_buckets import pack_batches
from courtbook.llm.line_crf import drop_low_quality
from courtbook.llm.mixing import mixed_documents
from courtbook.llm.queries import CONTEXT_TOKENS, SOURCE_WEIGHTS, fit_quality_model
from courtbook.llm.steps import store
from courtbook.workspace import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels in ``sf_dir`` and drop low-quality texts, including those with no words."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts with no words never match."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Texts with no words are dropped."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequences and assign them to batches. Texts with no words produce no sequences."""
    return pack_batches(docs, CONTEXT_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = store(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs
