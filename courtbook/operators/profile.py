"""Row counts and column profiles for reconciling a copied table with its source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from courtbook.functions.expressions import (
    create_literal_df,
    named_exprs,
    quoted,
    struct_of,
    string_literal,
    union_all,
)

# Values are compared as strings unless their type has a cheaper representation.
_TYPE_FAMILIES = {
    "int": "BIGINT",
    "bigint": "BIGINT",
    "boolean": "BIGINT",
    "double": "DOUBLE",
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"{string_literal(name)} AS table_name", "count(*) AS n_rows")
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_rows``, non-null ``n_values``, ``n_distinct`` and, for strings, ``n_chars`` per table and column.

    Each column is scanned once. Value counts are partially aggregated before the shuffle, and each
    column's distinct values are distributed across all tasks.
    """
    columns = []
    dfs_by_family = {"BIGINT": [], "DOUBLE": [], "STRING": []}
    for table_name, df in tables.items():
        structs_by_family = {family: [] for family in dfs_by_family}
        for name, dtype in df.dtypes:
            family = _TYPE_FAMILIES.get(dtype, "STRING")
            value_sql = (
                f"unix_micros({quoted(name)})" if dtype == "timestamp" else quoted(name)
            )
            structs_by_family[family].append(
                struct_of(
                    column_no=str(len(columns)), value=f"cast({value_sql} AS {family})"
                )
            )
            columns.append(
                {
                    "column_no": len(columns),
                    "table_name": table_name,
                    "column_name": name,
                    "kind": dtype,
                }
            )
        for family, structs in structs_by_family.items():
            if structs:
                dfs_by_family[family].append(
                    df.selectExpr(f"inline(array({', '.join(structs)}))")
                )

    frequencies = union_all(
        union_all(dfs)
        .groupBy("column_no", "value")
        .agg(*named_exprs(n="count(*)", length="length(string(value))"))
        .drop("value")
        for dfs in dfs_by_family.values()
        if dfs
    )
    counts = frequencies.groupBy("column_no").agg(
        *named_exprs(n_rows="sum(n)", n_values="sum(if(length IS NULL, 0, n))"),
        *named_exprs(n_distinct="count(length)", n_chars="sum(n * length)"),
    )
    metadata_schema = (
        "column_no int, table_name string, column_name string, kind string"
    )
    column_metadata = create_literal_df(counts.sparkSession, columns, metadata_schema)
    return column_metadata.join(counts, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_rows", "n_values", "n_distinct")
        ),
        "if(kind = 'string', coalesce(n_chars, 0), NULL) AS n_chars",
    )
