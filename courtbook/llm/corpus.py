"""Tokenization rules and document keys shared by all corpus operators.

Operators accept any DataFrame with an integer ``doc_id`` and a string ``text``. They select the columns
they need before adding new ones, so extra input columns cannot cause name collisions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_json

from courtbook.operators.joins import skew_join
from courtbook.workspace import repartition_if_small

# In Java, \s matches only the space and the characters from tab to carriage return.
WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '\\S+', 0)"
WORD_COUNT_EXPR = r"cast(regexp_count(coalesce(text, ''), '\\S+') AS BIGINT)"
NORMALIZED_TEXT_EXPR = r"regexp_replace(coalesce(text, ''), '\\s(?:\\s+|(?<! ))', ' ')"
NON_BLANK_LINES_EXPR = (
    r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE '\\S')"
)

# Rows with the same id and text share a document key. Keys sort by id, with null ids last.
NULL_ID_RANK = 2**63 - 1
DOCUMENT_KEY_EXPR = (
    f"named_struct('rank', coalesce(doc_id, {NULL_ID_RANK}), 'mark', xxhash64(text))"
)


def extract_doc_id(key_expr: str) -> str:
    """Return a SQL expression that extracts ``doc_id`` from a `DOCUMENT_KEY_EXPR` value."""
    return f"nullif({key_expr}.rank, {NULL_ID_RANK})"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def select_rows_by_key(
    docs: DataFrame, keys: DataFrame, key_expr: str = DOCUMENT_KEY_EXPR
) -> DataFrame:
    """Return one full row of ``docs`` per row of ``keys``, a single-column DataFrame of ``key_expr`` values.

    Ties between rows with the same key are broken deterministically.
    """
    row_struct = struct("*")
    keyed = docs.select(
        expr(key_expr).alias("identity"),
        row_struct.alias("row"),
        to_json(row_struct.dropFields("text")).alias("others"),
    )
    ranked = keyed.selectExpr(
        "identity",
        "row",
        "row_number() OVER (PARTITION BY identity ORDER BY others) AS n",
    )
    return (
        ranked.filter("n = 1").join(keys.toDF("identity"), "identity").select("row.*")
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to each row's ``doc_id`` and ``text`` on the ``document`` key."""
    keyed = docs.selectExpr("doc_id", "text", f"{DOCUMENT_KEY_EXPR} AS document")
    return skew_join(keyed, results, "document", "left").drop("document")
