"""Render tables as T-SQL text: ``CREATE TABLE`` from a catalog and one ``INSERT`` per row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from courtbook.functions.dates import INSTANT_FORMAT
from courtbook.functions.expressions import (
    with_exprs,
    create_literal_df,
    named_exprs,
    quoted,
    string_literal,
)
from courtbook.schemas import CATALOG_COLUMNS

DEFAULT_SCHEMA = "dbo"
USER_TABLE = "U"
# The catalog reports lengths in bytes; nchar and nvarchar use two bytes per character.
UNLIMITED_LENGTH = -1
BYTES_PER_CHARACTER = {"char": 1, "varchar": 1, "nchar": 2, "nvarchar": 2}
# Spark to T-SQL type mapping. Unlisted types are not supported.
DATABASE_TYPES = {
    ByteType: "smallint",
    ShortType: "smallint",
    IntegerType: "int",
    LongType: "bigint",
    FloatType: "real",
    DoubleType: "float",
    DecimalType: "decimal",
    BooleanType: "bit",
    DateType: "date",
    TimestampNTZType: "datetime2",
    TimestampType: "datetimeoffset",
    StringType: "nvarchar",
}


def flatten_catalog(
    objects_df: DataFrame, columns_df: DataFrame, types_df: DataFrame
) -> DataFrame:
    """Build ``catalog_columns`` by joining the system tables for objects (with schema names), columns and types."""
    names_df = objects_df.selectExpr(
        "object_id", "schema_name", "name AS object_name", "rtrim(type) AS object_type"
    )
    renames = {
        "column_id": "column_no",
        "name": "column_name",
        "precision": "num_precision",
        "scale": "num_scale",
    }
    return (
        columns_df.withColumnsRenamed(renames)
        .join(names_df, "object_id")
        .join(types_df.selectExpr("user_type_id", "name AS type_name"), "user_type_id")
        .selectExpr(
            *(
                f"cast({name} AS {data_type}) AS {name}"
                for name, data_type in CATALOG_COLUMNS.columns.items()
            )
        )
    )


def infer_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``catalog_columns`` from DataFrame schemas. Generated object IDs are negative, unlike a database's."""
    columns = []
    for table_no, (name, df) in enumerate(tables.items(), start=1):
        for column_no, field in enumerate(df.schema, start=1):
            if type(field.dataType) not in DATABASE_TYPES:
                raise TypeError(
                    f"{name}.{field.name} is a {field.dataType.simpleString()}, which SQL text cannot hold"
                )
            columns.append(
                {
                    "object_id": -table_no,
                    "schema_name": DEFAULT_SCHEMA,
                    "object_name": name,
                    "object_type": USER_TABLE,
                    "column_no": column_no,
                    "column_name": field.name,
                    "type_name": DATABASE_TYPES[type(field.dataType)],
                    "max_length": UNLIMITED_LENGTH,
                    "num_precision": getattr(field.dataType, "precision", 0),
                    "num_scale": getattr(field.dataType, "scale", 0),
                    "is_nullable": True,
                    "is_identity": False,
                }
            )
    return create_literal_df(spark, columns, CATALOG_COLUMNS.ddl)


def build_create_statements(catalog_df: DataFrame) -> DataFrame:
    """Build one CREATE TABLE ``statement`` per user table from a catalog with one row per column."""

    def quote_name(name: str) -> str:
        return f"concat('[', replace({name}, ']', ']]'), ']')"

    def length_sql(width: int) -> str:
        return f"if(max_length = {UNLIMITED_LENGTH}, 'MAX', string(floor(max_length / {width})))"

    length_cases = " ".join(
        f"WHEN type_name = '{sql_type}' THEN {length_sql(width)}"
        for sql_type, width in BYTES_PER_CHARACTER.items()
    )
    size = f"CASE {length_cases} WHEN type_name IN ('decimal', 'numeric') THEN concat(num_precision, ',', num_scale) END"
    definition_expr = rf"""concat(
        '\n    ', {quote_name("column_name")}, ' ', {quote_name("type_name")},
        coalesce(concat('(', {size}, ')'), ''),
        if(is_nullable, ' NULL', ' NOT NULL'),
        if(is_identity, ' IDENTITY(1,1)', ''))"""
    columns_df = with_exprs(
        catalog_df.filter(f"object_type = '{USER_TABLE}'"), definition=definition_expr
    )
    statement_expr = rf"""concat(
        'CREATE TABLE ', {quote_name("schema_name")}, '.', {quote_name("object_name")}, ' (',
        array_join(sort_array(collect_set(struct(column_no, definition))).definition, ','), '\n);')"""
    return columns_df.groupBy("object_id", "schema_name", "object_name").agg(
        *named_exprs(statement=statement_expr)
    )


def qualified_name(table_name: str, schema_name: str = DEFAULT_SCHEMA) -> str:
    return ".".join(
        f"[{name.replace(']', ']]')}]" for name in (schema_name, table_name)
    )


def insert_prefix(table_name: str, schema_name: str = DEFAULT_SCHEMA) -> str:
    return f"INSERT INTO {qualified_name(table_name, schema_name)} VALUES ("


def build_insert_statements(
    df: DataFrame, table_name: str, schema_name: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Build one INSERT ``statement`` per row, without a shuffle."""
    values = ", ".join(
        sql_literal(quoted(field.name), field.dataType) for field in df.schema
    )
    prefix = string_literal(insert_prefix(table_name, schema_name))
    return df.selectExpr(
        f"concat({prefix}, concat_ws(', ', {values}), ');') AS statement"
    )


def sql_literal(value: str, data_type: DataType) -> str:
    """Return Spark SQL that formats a T-SQL literal: numbers unquoted, booleans as 1 or 0, other types quoted."""
    if isinstance(data_type, BooleanType):
        formatted = f"string(int({value}))"
    elif isinstance(data_type, (FloatType, DoubleType)):
        # Spark orders NaN above infinity, so both become NULL.
        formatted = f"if(abs({value}) < double('infinity'), string({value}), NULL)"
    elif isinstance(data_type, NumericType):
        formatted = f"string({value})"
    elif isinstance(data_type, TimestampType):
        formatted = rf"concat('\'', date_format({value}, '{INSTANT_FORMAT}'), '\'')"
    elif isinstance(data_type, TimestampNTZType):
        padded = f"if(contains(string({value}), '.'), rpad(string({value}), 26, '0'), string({value}))"
        formatted = rf"concat('\'', {padded}, '\'')"
    else:
        formatted = rf"concat('\'', replace(string({value}), '\'', '\'\''), '\'')"
    return f"coalesce({formatted}, 'NULL')"
