"""Data quality checks for landed pages: schema drift, duration formats, corrections and missing games."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import (
    with_exprs,
    prevent_inlining,
    labels_where,
    named_exprs,
    struct_of,
    union_all,
)
from courtbook.ingest import schedule
from courtbook.ingest.documents import (
    COPIED_MEASURES,
    GAME_FACTS,
    MAX_ATTEMPTS,
    NIGHTLY_PAGE_KEY,
    PLAYER_BOX_SCORES,
    landed_documents,
    parse_pages,
    to_source_field_name,
)
from courtbook.ingest.embedded_json import ANY, GAME_PATH, extract_game
from courtbook.ingest.staging import stage_batch
from courtbook.operators import cleaning
from courtbook.operators.joins import skew_join
from courtbook.schemas import BOX_MEASURES, GAME_PAGES, PLAYER_STATISTICS
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import materialize_measured, repartition_if_small, switched_on

# Typical documents fit within this nesting depth. Deeper ones are traversed in additional passes.
LEVELS_PER_PASS = 6
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_COUNT_MEASURES = [name for name in COPIED_MEASURES if BOX_MEASURES[name] == "int"]


def document_field_drift(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """List every JSON path and type in the landed documents to detect schema drift."""
    pages = extract_game(
        repartition_if_small(read_table(spark, data, "game_pages")), {"gameId": ANY}
    )
    with switched_on(spark, DUPLICATE_KEYS_SETTING):
        page_paths = _extract_json_paths(pages.filter("outcome = 'ok'"))
    observed_paths = page_paths.dropDuplicates(list(GAME_PAGES.key)).selectExpr(
        "run_date", "explode(found) AS seen"
    )
    group_exprs = named_exprs(
        json_path="substr(seen, instr(seen, ' ') + 1)",
        json_type="substring_index(seen, ' ', 1)",
    )
    return observed_paths.groupBy(*group_exprs).agg(
        *named_exprs(
            n_documents="count(*)",
            first_run_date="min(run_date)",
            last_run_date="max(run_date)",
        )
    )


def _extract_json_paths(pages: DataFrame) -> DataFrame:
    """Return each page's key and its distinct JSON types and paths (``found``), without a shuffle."""
    root_node = _json_node_sql(
        "string(NULL)", f"variant_get(try_parse_json(script), '$.{GAME_PATH}')"
    )
    pending_df = pages.select(
        *GAME_PAGES.key,
        *named_exprs(
            open=f"array({root_node})", found="cast(array() AS ARRAY<STRING>)"
        ),
    )
    completed_dfs = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            pending_df = _expand_next_level(pending_df)
        expanded_df, metrics = materialize_measured(
            pending_df, n="count_if(size(open) > 0)"
        )
        completed_dfs.append(expanded_df.filter("size(open) = 0").drop("open"))
        if not metrics["n"]:
            return union_all(completed_dfs)
        pending_df = expanded_df.filter("size(open) > 0")


def _json_node_sql(path: str, value: str) -> str:
    """Build SQL for a JSON node: its path, variant value, and object ``members`` or array ``elements``."""
    node_struct = struct_of(
        path=path,
        value="part",
        members="try_cast(part AS MAP<STRING, VARIANT>)",
        elements="try_cast(part AS ARRAY<VARIANT>)",
    )
    return f"transform(array({value}), part -> {node_struct})[0]"


def _expand_next_level(pages: DataFrame) -> DataFrame:
    """Expand the ``open`` nodes: add each child's type and path to ``found``, and queue nested objects and arrays."""
    member_node = _json_node_sql(
        "concat_ws('.', parent.path, member.key)", "member.value"
    )
    element_node = _json_node_sql("concat(parent.path, '[]')", "element")
    children = f"""flatten(transform(open, parent -> coalesce(
        transform(map_entries(parent.members), member -> {member_node}),
        transform(parent.elements, element -> {element_node}),
        array())))"""
    json_type = """CASE WHEN child.members IS NOT NULL THEN 'object' WHEN child.elements IS NOT NULL THEN 'array'
        ELSE coalesce(map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')[schema_of_variant(child.value)],
            'number') END"""
    return with_exprs(
        with_exprs(pages, open=prevent_inlining(children)),
        found=f"array_union(found, transform(open, child -> concat({json_type}, ' ', child.path)))",
        open="filter(open, child -> child.members IS NOT NULL OR child.elements IS NOT NULL)",
    )


def parse_minutes_text(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Parse each distinct duration and playing-time string with both the duration and clock parsers."""
    origins = {
        "game": "array(duration)",
        "team": "array(home_minutes, away_minutes)",
        "player": "lines.minutes",
    }
    origin_structs = ", ".join(
        struct_of(origin=f"'{origin}'", texts=array_expr)
        for origin, array_expr in origins.items()
    )
    value_counts = (
        landed_documents(spark, data, GAME_FACTS, PLAYER_BOX_SCORES)
        .selectExpr(f"inline(array({origin_structs}))")
        .selectExpr("origin", "explode(texts) AS minutes_text")
        .filter("minutes_text IS NOT NULL")
        .groupBy("origin", "minutes_text")
        .agg(*named_exprs(n_values="count(*)"))
    )
    raw_minutes = with_exprs(
        value_counts, duration_minutes="minutes_text", clock_minutes="minutes_text"
    )
    return cleaning.clock_minutes(
        cleaning.duration_minutes(raw_minutes, ["duration_minutes"]), ["clock_minutes"]
    )


def box_score_corrections(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return field-level changes to player stat lines between successive nightly snapshots of a game.

    An added or removed player produces a single row for the field ``listed``.
    """
    counts_expr = f"array({', '.join(f'try_cast(entry.{name} AS BIGINT)' for name in _COUNT_MEASURES)})"
    snapshots = landed_documents(spark, data, PLAYER_BOX_SCORES).selectExpr(
        "game_id",
        "run_date",
        "lines.person_id AS people",
        f"transform(lines, entry -> {counts_expr}) AS lines",
    )
    # A game has one document per run date, so window partition size is bounded by the number of dates.
    previous_snapshot = "lag(struct(run_date, people, lines)) OVER (PARTITION BY game_id ORDER BY run_date)"
    changed_df = with_exprs(snapshots, old=previous_snapshot).filter(
        "old.people != people OR old.lines != lines"
    )

    def first_stat_line_sql(prefix: str) -> str:
        return f"get({prefix}lines, int(array_position({prefix}people, person_id)) - 1)"

    players = with_exprs(
        changed_df, person_id="explode(array_union(old.people, people))"
    ).filter("person_id IS NOT NULL")
    field_diffs = ", ".join(
        struct_of(
            field_name=f"'{to_source_field_name(name)}'",
            old_value=f"was[{index}]",
            new_value=f"now[{index}]",
        )
        for index, name in enumerate(_COUNT_MEASURES)
    )
    roster_diff = struct_of(
        field_name="'listed'",
        old_value="bigint(was IS NOT NULL)",
        new_value="bigint(now IS NOT NULL)",
    )
    return (
        with_exprs(
            players,
            was=first_stat_line_sql("old."),
            now=first_stat_line_sql(""),
            previous_run_date="old.run_date",
        )
        .filter("NOT was <=> now")
        .selectExpr(
            "*",
            f"inline(if(was IS NULL OR now IS NULL, array({roster_diff}), array({field_diffs})))",
        )
        .filter("NOT old_value <=> new_value")
        .select(
            "game_id",
            "run_date",
            "person_id",
            "field_name",
            "previous_run_date",
            "old_value",
            "new_value",
        )
    )


def refresh_change_feed(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Dry-run the player statistics load, classifying each row as insert, update, unchanged or stale.

    A stale row no longer appears in its game's landed pages; a load never deletes it.
    """
    table = PLAYER_STATISTICS
    batch = stage_batch(read_table(spark, data, "game_pages"), None, [table])
    incoming = batch.staged[table.name]
    value_columns = sorted(name for name in table.columns if name not in table.key)
    game_ids = incoming.accepted.select("game_id").distinct()
    stored_df = skew_join(
        read_table(spark, data, table.name), game_ids, "game_id", "left_semi"
    )
    stored_df = stored_df.selectExpr(
        *table.key, f"struct({', '.join(value_columns)}) AS stored"
    )
    diff_df = with_exprs(
        incoming.latest.join(stored_df, list(table.key), "full"),
        differing=labels_where(
            {name: f"NOT {name} <=> stored.{name}" for name in value_columns}
        ),
    )
    change_type_expr = """CASE
        WHEN stored IS NULL THEN 'insert' WHEN run_date IS NULL THEN 'stale'
        WHEN size(differing) = 0 THEN 'unchanged' ELSE 'update' END"""
    return with_exprs(diff_df, change_type=change_type_expr).selectExpr(
        *table.key,
        "change_type",
        "run_date",
        "if(change_type = 'update', array_join(differing, ','), NULL) AS changed_columns",
    )


def missed_games(
    spark: SparkSession, data: DatasetLike, as_of: date | None = None
) -> DataFrame:
    """Find past games that are neither stored nor loadable, flagging those only a catch-up run will retry."""
    pages = read_table(spark, data, "game_pages")
    as_of_expr = schedule.date_literal(as_of or schedule.latest_night(pages))
    overdue_games = (
        read_table(spark, data, "league_schedule")
        .filter("game_id IS NOT NULL")
        .groupBy("game_id")
        .agg(*named_exprs(game_date_time_est="max(game_date_time_est)"))
        .filter(schedule.window_of(schedule.CATCH_UP_MODE).contains(as_of_expr))
        .join(read_table(spark, data, "games"), "game_id", "left_anti")
    )
    first_document_complete = f"min_by(is_complete, if(outcome = 'ok' AND attempt <= {MAX_ATTEMPTS}, attempt, NULL))"
    fetch_summary = (
        parse_pages(skew_join(pages, overdue_games, "game_id", "left_semi"))
        .groupBy(*NIGHTLY_PAGE_KEY)
        .agg(*named_exprs(loadable=first_document_complete))
        .groupBy("game_id")
        .agg(*named_exprs(nights="count(*)", loadable="bool_or(loadable)"))
    )
    reason_expr = """CASE
        WHEN nights IS NULL THEN 'never_fetched' WHEN loadable IS NULL THEN 'fetch_failed'
        ELSE 'incomplete' END"""
    in_next_nightly_window = schedule.window_of(schedule.NIGHTLY_MODE).contains(
        f"date_add({as_of_expr}, 1)"
    )
    return (
        overdue_games.join(fetch_summary, "game_id", "left")
        .filter("loadable IS NOT TRUE")
        .selectExpr(
            "game_id",
            "game_date_time_est AS scheduled_at",
            f"{reason_expr} AS reason",
            "int(coalesce(nights, 0)) AS nights_tried",
            f"NOT ({in_next_nightly_window}) AS needs_catch_up",
        )
    )
