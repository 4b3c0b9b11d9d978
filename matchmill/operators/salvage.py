"""Repair malformed JSON in dead letters. Repairs never fabricate values."""

from pyspark.sql import DataFrame

from matchmill.functions import tokens
from matchmill.functions.sql_text import literal
from matchmill.operators.decode import with_optimizer_barrier
from matchmill.wire import WIRE_SCHEMAS, walk_fields

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED = r"'((?:[^'\"\\]++|\\.|'(?!\s*+[,:}\]]))*+)'"

# Matches an object with up to one level of nested objects, the maximum depth of any event.
_FLAT_CONTENT = rf'(?:{_STRING}|[^"{{}}]++)'
_OBJECT = rf"\{{(?:{_FLAT_CONTENT}|\{{{_FLAT_CONTENT}*+\}})*+\}}"

# Matches the complete members of an object: those followed by a comma, plus a final one with a closed value.
_COMPLETE_MEMBER = rf"\s*+{_STRING}\s*+:\s*+(?:{_STRING}|\{{{_FLAT_CONTENT}*+\}}|[^\"{{}},]++(?=,))\s*+"
_TRUNCATED_OBJECT = rf"\A\s*+(\{{{_COMPLETE_MEMBER}(?:,{_COMPLETE_MEMBER})*+)(?s:.*)"


def _regexp_replace_sql(pattern: str, replacement: str, text_sql: str = "text") -> str:
    return f"regexp_replace({text_sql}, {literal(pattern)}, {literal(replacement)})"


def _restore_keys_sql() -> str:
    """Return SQL that restores keys with characters replaced by U+FFFD, if exactly one schema key matches."""
    schema_keys = sorted(
        {
            field.name
            for fields in WIRE_SCHEMAS.values()
            for _, field in walk_fields(fields)
        }
    )
    corrupted_keys = (
        f"regexp_extract_all(text, {literal(r'"([\w-]*+�[\w�-]*+)"\s*+:')})"
    )
    matches = f"""filter(array({", ".join(map(literal, schema_keys))}),
                         name -> name LIKE replace(replace(key, '_', '\\\\_'), '\\uFFFD', '_'))"""
    restored_text = (
        f"""replace(mended, concat('"', key, '"'), concat('"', {matches}[0], '"'))"""
    )
    return f"aggregate({corrupted_keys}, text, (mended, key) -> IF(size({matches}) = 1, {restored_text}, mended))"


def _build_repair_exprs() -> dict[str, str]:
    """Return the repair SQL expressions by name, in order. Each is a no-op unless ``text`` has its defect."""
    json_string_regex = literal(rf"\A\s*+{_STRING}\s*+\z")
    unquoted_text = f"IF(text RLIKE {json_string_regex}, from_json(concat('[', text, ']'), 'array<string>')[0], text)"
    return {
        "utf16": "IF(contains(text, '{\\u0000'), replace(text, '\\u0000'), text)",
        "quoted_twice": f"coalesce({unquoted_text}, text)",
        "single_quotes": _regexp_replace_sql(
            rf"\G((?:{_STRING}|[^\"']++)*+){_SINGLE_QUOTED}", '$1"$2"'
        ),
        "trailing_comma": _regexp_replace_sql(
            rf'\G((?:{_STRING}|[^",]++|,(?!\s*+[}}\]]))*+),', "$1"
        ),
        "damaged_key": f"IF(contains(text, '\\uFFFD'), {_restore_keys_sql()}, text)",
        "cut_off": f"IF(text RLIKE {literal(rf'\A\s*+{_OBJECT}')}, text, {_regexp_replace_sql(_TRUNCATED_OBJECT, '$1}')})",
    }


def repair_dead_letters(dlq_df: DataFrame) -> DataFrame:
    """Repair each dead letter's ``original`` and return one row per JSON object extracted from it.

    Adds ``part_no`` (1-based), the object as ``candidate`` and the names of the applied ``repairs``.
    Identical objects within a dead letter are deduplicated. A dead letter with no object yields one row,
    with null ``part_no`` and ``candidate``.
    """
    input_columns = dlq_df.columns
    text_sql = f"coalesce({tokens.as_string('original')}, {tokens.to_json('original', ['array'])})"
    df = dlq_df.selectExpr(
        *input_columns,
        f"{text_sql} AS text",
        "cast(array() AS array<string>) AS repairs",
    )
    for name, repair_sql in _build_repair_exprs().items():
        applied_repairs = (
            f"IF(mended = text, repairs, array_append(repairs, '{name}')) AS repairs"
        )
        df = df.selectExpr("*", f"{repair_sql} AS mended").selectExpr(
            *input_columns, "mended AS text", applied_repairs
        )
    objects = f"array_distinct(regexp_extract_all(text, {literal(_OBJECT)}, 0))"
    parts_df = with_optimizer_barrier(df, "text", "repairs").selectExpr(
        "*", f"posexplode_outer({objects}) AS (at, candidate)"
    )
    return parts_df.selectExpr(
        *input_columns,
        "at + 1 AS part_no",
        "candidate",
        """CASE WHEN candidate IS NULL THEN array()
                WHEN candidate = btrim(text, ' \\t\\r\\n') THEN repairs
                ELSE array_append(repairs, 'unwrapped') END AS repairs""",
    )
