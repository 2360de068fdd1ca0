"""URL filtering using a sort-merge range join.

In reverse domain notation, a host and its subdomains form one key interval, as do all paths sharing
a prefix. These intervals can nest but never partially overlap. Their endpoints are sorted together
with the URLs, and a sweep line tracks the stack of open intervals. The first sweep matches each URL
to rule hosts, and the second matches rule paths under those hosts. Both sides of the join can be large.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import (
    with_exprs,
    create_literal_df,
    named_exprs,
    union_all,
)
from courtbook.llm.steps import store
from courtbook.workspace import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_HOST_KEY_EXPR = r"concat(array_join(reverse(split(host, '\\.')), '.'), '.')"
# Event sort order: for equal keys, an interval opens before a URL is matched.
_CARRIED, _BORDER, _POINT = 0, 1, 2


def _lower_ascii(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for `apply_url_rules` from a small list of (verdict, host, path) tuples."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page's ``url`` to a rule and return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule has a ``verdict``, a ``host`` and a ``path``. It matches URLs on that host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence, with ties going to the longer host
    and then to ``block``. Unmatched URLs get the ``default`` verdict. A null rule path is treated as empty,
    and rules without a host or verdict are ignored.

    Duplicate rows and null ids are preserved, and empty input gives empty output. URLs are never
    truncated, and columns other than ``page_id`` and ``url`` are ignored.
    """
    urls = pages.select(
        "page_id",
        *named_exprs(
            host=_lower_ascii(
                f"regexp_extract(coalesce(url, ''), {_HOST_PATH_PATTERN}, 1)"
            ),
            path=f"regexp_extract(coalesce(url, ''), {_HOST_PATH_PATTERN}, 2)",
        ),
    )
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        *named_exprs(host=_lower_ascii("host"), path="coalesce(path, '')"), "verdict"
    )

    hosts = valid_rules.selectExpr(
        f"{_HOST_KEY_EXPR} AS key", f"{_HOST_KEY_EXPR} AS value"
    ).distinct()
    host_matches = match_prefixes(with_exprs(urls, key=_HOST_KEY_EXPR), hosts)
    # Hosts contain no slash, so one host's path keys are never a prefix of another's.
    probes = host_matches.selectExpr(
        "point_no AS url_no", *urls.columns, "explode_outer(stack) AS site"
    )
    probes = with_exprs(probes, key="concat(coalesce(site, ''), '/', path)").drop(
        "site"
    )
    priority = "struct(length(host || path) AS size, length(host) AS depth, verdict, host || path AS rule)"
    paths = valid_rules.groupBy(
        *named_exprs(key=f"concat({_HOST_KEY_EXPR}, '/', path)")
    ).agg(*named_exprs(value=f"max({priority})"))

    matches_by_url = match_prefixes(probes, paths).groupBy("url_no", *urls.columns)
    return matches_by_url.agg(*named_exprs(best="max(array_max(stack))")).selectExpr(
        *urls.columns, "best.rule", f"coalesce(best.verdict, '{default}') AS verdict"
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a unique ``point_no`` and a ``stack`` holding the ``value`` of every prefix of each point's ``key``.

    Each task sweeps one range partition of the sorted events, starting from the stack of intervals left
    open by earlier partitions. Points with the same key may span multiple partitions.
    """
    n_partitions = get_shuffle_partitions(points.sparkSession)
    probes = with_exprs(
        points,
        key="binary(key)",
        kind=str(_POINT),
        tie=f"xxhash64({', '.join(points.columns)})",
    )
    partitioned = union_all([probes, _interval_endpoints(prefixes)]).repartitionByRange(
        n_partitions, "key", "kind", "tie"
    )
    events = store(
        with_exprs(
            partitioned.drop("tie"),
            part="spark_partition_id()",
            point_no="monotonically_increasing_id()",
        )
    )

    end_stacks = (
        events.filter(f"kind = {_BORDER}")
        .groupBy("part")
        .agg(*named_exprs(stack="max_by(stack, key)"))
    )
    carry_ranges = with_exprs(
        end_stacks, until=f"lead(part, 1, {n_partitions - 1}) OVER (ORDER BY part)"
    ).filter("until > part")
    start_stacks = carry_ranges.selectExpr(
        "explode(sequence(part + 1, until)) AS part", "stack", f"{_CARRIED} AS kind"
    )
    forward_filled = with_exprs(
        union_all([events, start_stacks]).repartitionById(n_partitions, "part"),
        stack="last(stack, true) OVER (PARTITION BY part ORDER BY key NULLS FIRST, kind ROWS UNBOUNDED PRECEDING)",
    )
    return forward_filled.filter(f"kind = {_POINT}").drop("key", "kind", "part")


def _interval_endpoints(prefixes: DataFrame) -> DataFrame:
    """Return the start and end event of each prefix interval, with the stack after its push or pop.

    Appending 0xFF gives a safe upper bound because that byte never occurs in UTF-8.
    """
    key_prefixes = prefixes.selectExpr(
        "key",
        "explode(transform(sequence(1, length(key)), n -> left(key, n))) AS outer",
    )
    enclosing = key_prefixes.join(prefixes.selectExpr("key AS outer", "value"), "outer")
    stacks = enclosing.groupBy("key").agg(
        *named_exprs(stack="sort_array(collect_list(struct(outer, value))).value")
    )
    push_expr = "struct(binary(key) AS key, stack)"
    pop_expr = "struct(concat(binary(key), X'FF') AS key, slice(stack, 1, size(stack) - 1) AS stack)"
    return stacks.selectExpr(
        f"inline(array({push_expr}, {pop_expr}))", f"{_BORDER} AS kind"
    )
