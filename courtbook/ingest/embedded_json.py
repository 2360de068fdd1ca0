"""Extract the game object at ``props.pageProps.game`` from a landed page's first JSON script tag."""

from pyspark.sql import DataFrame

from courtbook.functions.expressions import (
    with_exprs,
    prevent_inlining,
    struct_of,
    string_literal,
)

HTTP_OK = 200
GAME_PATH = "props.pageProps.game"

# Leaf types of a schema spec. Numbers are parsed as doubles; other values are kept as variants so
# their JSON type can be checked later. A dict represents an object and a one-item list an array.
NUMBER, ANY = "double", "variant"
SchemaSpec = str | list | dict

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_SCRIPT_OPEN = r"<(?i:script)(?=[\s/>])"
_BEFORE_TYPE = (
    rf"(?:[\s/]++|(?!(?i:type)[\s=/>])[^\s=/>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+)*+"
)
_JSON_TYPE = r"""(?i:type)\s*+=\s*+(?:"application/json"|'application/json'|application/json(?=[\s>]))"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE})*+"
_SCRIPT_CONTENT = r"(?:[^<]++|<(?!/(?i:script)[\s/>]))*+"
_JSON_SCRIPT_OPEN = _SCRIPT_OPEN + _BEFORE_TYPE + _JSON_TYPE
_SKIPPED_MARKUP = rf"[^<]++|<!--.*?(?:-->|\z)|(?!{_JSON_SCRIPT_OPEN})(?:{_SCRIPT_OPEN}{_ATTRIBUTES}>{_SCRIPT_CONTENT}|<)"
# Matches in a single pass without backtracking, skipping HTML comments and other scripts' content.
FIRST_JSON_SCRIPT = rf"(?s)\A(?:{_SKIPPED_MARKUP})*+{_JSON_SCRIPT_OPEN}{_ATTRIBUTES}>({_SCRIPT_CONTENT})"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'rejected')"
)


def extract_game(pages: DataFrame, schema: dict) -> DataFrame:
    """Replace ``html`` with ``script``, ``outcome`` and ``game``, a struct with the given schema.

    The outcome is the first match among ``bad_status``, ``no_script``, ``bad_json``, ``no_game``
    and ``ok``; ``game`` is set only for ``ok``. Pages that match the schema are parsed once.
    The rest are reparsed to distinguish malformed JSON from type mismatches. A field with the
    wrong type becomes null without affecting other fields.
    """
    passthrough_columns = [name for name in pages.columns if name != "html"]
    script_expr = (
        f"get(regexp_extract_all(html, {string_literal(FIRST_JSON_SCRIPT)}, 1), 0)"
    )
    df = with_exprs(pages, script=f"if(http_status = {HTTP_OK}, {script_expr}, NULL)")
    df = with_exprs(df, parsed=_parse_in_envelope(_page_ddl(_to_ddl(schema))))
    df = with_exprs(
        df,
        fits=_is_single_json_value("parsed"),
        game=f"get(parsed.page, 0).{GAME_PATH}",
    )
    df = with_exprs(df, untyped=f"if(fits, NULL, {_parse_in_envelope('string')})")

    game_fields_expr = (
        f"from_json(script, '{_page_ddl('map<string, string>')}').{GAME_PATH}"
    )
    outcome_expr = f"""CASE
        WHEN NOT http_status <=> {HTTP_OK} THEN 'bad_status'
        WHEN script IS NULL THEN 'no_script'
        WHEN fits AND game.{next(iter(schema))} IS NOT NULL THEN 'ok'
        WHEN NOT fits AND NOT {_is_single_json_value("untyped")} THEN 'bad_json'
        WHEN size({game_fields_expr}) > 0 THEN 'ok'
        ELSE 'no_game' END"""
    df = with_exprs(df, outcome=prevent_inlining(outcome_expr))

    variant_expr = f"try_variant_get(try_parse_json(script), '$.{GAME_PATH}', '{_to_ddl(schema, ANY)}')"
    # A duplicate key anywhere in the script makes variant parsing fail, so a fallback is needed.
    fallback_expr = _parse_array_elements(
        f"from_json(script, '{_page_ddl(_to_ddl(_with_string_arrays(schema)))}').{GAME_PATH}",
        schema,
    )
    repaired_expr = f"coalesce(from_json(to_json({variant_expr}), '{_to_ddl(schema)}', {_STRICT_JSON_OPTIONS}), {fallback_expr})"
    game_expr = f"CASE WHEN outcome = 'ok' THEN if(fits, game, {repaired_expr}) END"
    return df.selectExpr(
        *passthrough_columns, "script", "outcome", f"{game_expr} AS game"
    )


def merge_forms(one: SchemaSpec, other: SchemaSpec) -> SchemaSpec:
    """Recursively merge two schema specs, keeping the fields of both."""
    if isinstance(one, dict):
        return one | {
            name: merge_forms(one[name], field_type) if name in one else field_type
            for name, field_type in other.items()
        }
    return [merge_forms(one[0], other[0])] if isinstance(one, list) else one


def _to_ddl(schema: SchemaSpec, leaf_type: str | None = None) -> str:
    if isinstance(schema, dict):
        return (
            "struct<"
            + ", ".join(
                f"{name}: {_to_ddl(field_type, leaf_type)}"
                for name, field_type in schema.items()
            )
            + ">"
        )
    if isinstance(schema, list):
        return f"array<{_to_ddl(schema[0], leaf_type)}>"
    return leaf_type or schema


def _with_string_arrays(schema: SchemaSpec) -> SchemaSpec:
    if isinstance(schema, dict):
        return {
            name: _with_string_arrays(field_type) for name, field_type in schema.items()
        }
    return ["string"] if isinstance(schema, list) else schema


def _parse_array_elements(parsed_expr: str, schema: SchemaSpec) -> str:
    """Parse each element of the nested string arrays separately, so a bad one cannot affect the rest."""

    def build_parse_expr(value: str, value_type: SchemaSpec) -> str:
        if isinstance(value_type, list):
            return f"transform({value}, element -> from_json(element, '{_to_ddl(value_type[0])}', {_STRICT_JSON_OPTIONS}))"
        if _with_string_arrays(value_type) == value_type:
            return value
        return struct_of(
            **{
                name: build_parse_expr(f"{value}.{name}", field_type)
                for name, field_type in value_type.items()
            }
        )

    return f"transform(array({parsed_expr}), outline -> {build_parse_expr('outline', schema)})[0]"


def _page_ddl(game_type: str) -> str:
    return _to_ddl({"props": {"pageProps": {"game": game_type}}})


def _parse_in_envelope(page_type: str) -> str:
    """Parse the script inside a JSON envelope to detect trailing content, which Spark otherwise ignores."""
    envelope = """concat('{"page":[', script, '],"closed":true}')"""
    return f"from_json({envelope}, 'page array<{page_type}>, closed boolean, rejected string', {_STRICT_JSON_OPTIONS})"


def _is_single_json_value(envelope: str) -> str:
    return f"(({envelope}.rejected IS NULL AND {envelope}.closed AND size({envelope}.page) = 1) IS TRUE)"
