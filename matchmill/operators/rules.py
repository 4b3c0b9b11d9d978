"""Declarative cleaning rules: a transform bound to a dotted path of one event type."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, reverse, trim, udf, upper

from matchmill.functions import tokens
from matchmill.functions.sql_text import case_when, quote_identifier, let, literal
from matchmill.operators.decode import (
    with_optimizer_barrier,
    object_column,
    object_name,
    token_at,
    with_sql,
)
from matchmill.wire import (
    INIT,
    MATCH,
    UNKNOWN,
    WIRE_SCHEMAS,
    Field,
    Path,
    Schemas,
    walk_fields,
)

# Every rule grows the query plan, so a larger rule table is rejected as a misconfiguration.
MAX_RULES = 1000

# Country id-to-name mapping used by the quality gate when no lookup table is provided.
DEFAULT_COUNTRIES = {
    "1": "Portugal",
    "2": "Brazil",
    "3": "United Kingdom",
    "4": "Germany",
    "5": "United States",
}

Lookup = Mapping[str, str] | DataFrame


@dataclass(frozen=True)
class Transform:
    """A field transform whose ``apply`` reads the ``_value`` token column and adds ``_result`` and ``_error``.

    ``_result`` is a token of one of the JSON ``result_types``. ``_error`` is an error message, or null on
    success. Both are ignored for rows where ``_value`` is null.
    """

    apply: Callable[[DataFrame], DataFrame]
    result_types: tuple[str, ...] = ("string",)


@dataclass(frozen=True)
class Rule:
    """Applies ``transform`` to the field at ``path``, writing to the sibling key ``target`` or in place."""

    number: int
    event_type: str
    path: str
    transform: Transform
    target: str | None = None


def text_transform(function: Callable[[Column], Column]) -> Transform:
    """Build a transform from a Spark string function. Non-string values produce an error."""

    def apply(df: DataFrame) -> DataFrame:
        result_df = df.withColumn("_result", function(expr(tokens.as_string("_value"))))
        message_sql = f"concat('expected a string, got ', {tokens.json_type('_value')})"
        error_sql = f"IF({tokens.is_string('_value')}, NULL, {message_sql})"
        return with_sql(
            result_df, {"_result": tokens.string_token("_result"), "_error": error_sql}
        )

    return Transform(apply)


def lookup_transform(lookup: Lookup) -> Transform:
    """Build a transform that maps ids to names. Unmatched scalars become UNKNOWN.

    A mapping is inlined in the query plan. A DataFrame of (unique id, name) uses a regular join, which
    Spark broadcasts if the table is small enough.
    """
    lookup_key = expr(tokens.as_string("_value"))
    result_sql = tokens.string_token(f"coalesce(_name, '{UNKNOWN}')")
    error_sql = f"IF({tokens.is_object('_value')} OR {tokens.is_array('_value')}, 'an id must be a single value', NULL)"

    def apply(df: DataFrame) -> DataFrame:
        if isinstance(lookup, DataFrame):
            enriched_df = df.join(
                lookup.toDF("_id", "_name"), lookup_key == col("_id"), "left"
            )
        else:
            entries = ", ".join(
                literal(text) for entry in lookup.items() for text in entry
            )
            enriched_df = df.withColumn(
                "_name", expr(f"cast(map({entries}) AS map<string,string>)")[lookup_key]
            )
        return with_sql(enriched_df, {"_result": result_sql, "_error": error_sql})

    return Transform(apply)


def python_transform(function: Callable[..., object], **params: object) -> Transform:
    """Build a transform that runs ``function(value, **params)`` as an Arrow-optimized Python UDF.

    The function may accept and return any JSON value. An exception fails only the affected event.
    """

    @udf("result string, error string", useArrow=True)
    def transform_udf(value_json):
        if value_json is None:
            return None, None
        try:
            return (
                json.dumps(function(json.loads(value_json), **params), allow_nan=False),
                None,
            )
        except Exception as error:
            return (
                None,
                (str(error) or type(error).__name__).encode(errors="replace").decode(),
            )

    def apply(df: DataFrame) -> DataFrame:
        udf_df = df.withColumn(
            "_call",
            transform_udf(
                expr(tokens.restore_lone_surrogates(tokens.to_json("_value")))
            ),
        )
        return with_sql(
            udf_df, {"_result": tokens.parse("_call.result"), "_error": "_call.error"}
        )

    return Transform(apply, result_types=tuple(tokens.TYPE_TESTS))


def failing_transform(message: str) -> Transform:
    return Transform(
        lambda df: with_sql(df, {"_result": "string(NULL)", "_error": literal(message)})
    )


UPPERCASE = text_transform(upper)


def build_default_rules(countries: Lookup = DEFAULT_COUNTRIES) -> list[Rule]:
    """Return the quality gate's default rules: uppercase every platform and add country names to init events."""
    return [
        Rule(1, INIT, "platform", UPPERCASE),
        Rule(2, INIT, "country", lookup_transform(countries), target="country_name"),
        Rule(3, MATCH, "user-a-postmatch-info.platform", UPPERCASE),
        Rule(4, MATCH, "user-b-postmatch-info.platform", UPPERCASE),
    ]


def load_rules(rules_df: DataFrame, countries: Lookup) -> list[Rule]:
    """Load a rule table in ``rule_no`` order. A rule with an unknown transform fails the events it applies to."""
    transforms = {
        "uppercase": UPPERCASE,
        "trim": text_transform(trim),
        "reverse": text_transform(reverse),
        "map_id_to_name": lookup_transform(countries),
    }
    rows = rules_df.orderBy("rule_no").take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"a rule table can have at most {MAX_RULES} rules")
    return [
        Rule(
            row.rule_no,
            row.event_type,
            row.field_path,
            transforms.get(row.transform_name)
            or failing_transform(f"unknown transform <{row.transform_name}>"),
            row.target_field or None,
        )
        for row in rows
    ]


class _RulePlanState:
    """Tracks where each token of one event type is stored after the rules planned so far.

    Rules never rebuild the event. Each written path gets one column with its latest token,
    which from then on also holds all fields nested under that path.
    """

    def __init__(self, fields: tuple[Field, ...], number: int):
        self._number = number
        self._declared = dict(walk_fields(fields))
        self._types = {path: set(field.types) for path, field in self._declared.items()}
        self.columns: dict[Path, str] = {}

    def _holder(self, path: Path) -> Path:
        """Return the outermost ancestor stored as a single token, or ``path`` itself if there is none."""
        ancestors = (path[:depth] for depth in range(1, len(path)))
        return next(
            (
                prefix
                for prefix in ancestors
                if prefix in self.columns or not self._is_opened(prefix)
            ),
            path,
        )

    def _is_opened(self, path: Path) -> bool:
        return not path or (
            path in self._declared and bool(self._declared[path].fields)
        )

    def reaches(self, path: Path) -> bool:
        """Return whether ``path`` can resolve to a value in any event."""
        storage_path = self._holder(path)
        return storage_path in self._types and (
            storage_path == path or "object" in self._types[storage_path]
        )

    def keys(self, path: Path) -> list[str]:
        """Return the possible keys of a decoded object: declared keys first, then keys added by rules."""
        return [field_path[-1] for field_path in self._types if field_path[:-1] == path]

    def token(self, path: Path) -> str:
        """Return SQL for the latest value at ``path``."""
        if not self.reaches(path):
            return "string(NULL)"
        if (storage_path := self._holder(path)) != path:
            return tokens.get_nested_member(
                self.token(storage_path), path[len(storage_path) :]
            )
        if path in self.columns:
            return self.columns[path]
        token_sql = token_at(path)
        for child in ((*path, key) for key in self.keys(path)):
            if any(
                written_path[: len(child)] == child for written_path in self.columns
            ):
                token_sql = let(
                    "unchanged",
                    token_sql,
                    _set_if_not_null_sql(self.token(child), "unchanged", child[-1:]),
                )
        return token_sql

    def write(self, path: Path, value: str, types: Iterable[str]) -> dict[str, str]:
        """Record a write and return the column update that sets ``path`` to the token ``value`` where non-null."""
        storage_path = self._holder(path)
        updated_sql = _set_if_not_null_sql(
            value, self.token(storage_path), path[len(storage_path) :]
        )
        self._types.setdefault(storage_path, set()).update(
            types if storage_path == path else ()
        )
        return {
            self.columns.setdefault(
                storage_path, f"_written_{self._number}_{len(self.columns)}"
            ): updated_sql
        }

    def json(self, path: Path = ()) -> str:
        """Return SQL that serializes the value at ``path`` (by default, the whole event) to JSON."""
        if path in self.columns or not self._is_opened(path):
            return tokens.to_json(self.token(path), self._types[path])
        object_sql = tokens.object_json(
            {key: self.json((*path, key)) for key in self.keys(path)}
        )
        return f"IF({object_column(path)} IS NULL, NULL, {object_sql})"


def _set_if_not_null_sql(value: str, base_token: str, path: Path) -> str:
    """Return SQL for ``base_token`` with ``path`` set to ``value``, or unchanged if ``value`` is null."""
    return f"IF({value} IS NULL, {base_token}, {tokens.with_member(base_token, path, value)})"


def _build_updated_object_exprs(
    plan_states: Mapping[str, _RulePlanState], schemas: Schemas
) -> dict[str, str]:
    """Build SQL for each object column of the decoded event, with all rule updates applied."""
    exprs = {}
    for path in dict.fromkeys(
        path[:-1] for fields in schemas.values() for path, _ in walk_fields(fields)
    ):
        members: dict[str, dict[str, str]] = {}
        for event_type, plan_state in plan_states.items():
            for key in plan_state.keys(path):
                members.setdefault(key, {})[event_type] = plan_state.token((*path, key))
        exprs[object_name(path)] = tokens.make_object(
            {key: _case_by_event_type(sql) for key, sql in members.items()}
        )
    return exprs


def _case_by_event_type(exprs_by_type: Mapping[str, str]) -> str:
    """Return SQL that selects an expression by event type, omitting the CASE if all are identical."""
    distinct_exprs = set(exprs_by_type.values())
    return (
        distinct_exprs.pop()
        if len(distinct_exprs) == 1
        else case_when("event_type", exprs_by_type)
    )


def _apply_rule(df: DataFrame, rule: Rule, plan_state: _RulePlanState) -> DataFrame:
    """Apply one rule, writing its result token and recording its outcome."""
    source = tuple(rule.path.split("."))
    target = (*source[:-1], rule.target or source[-1])
    is_eligible = f"fault IS NULL AND event_type = {literal(rule.event_type)} AND failed_rule IS NULL"
    # The explode generator stops the optimizer from tracing the value back through all earlier rules.
    input_df = df.selectExpr(
        "*",
        f"explode(array(IF({is_eligible}, {plan_state.token(source)}, NULL))) AS _value",
    )
    new_value_sql = "IF(_value IS NOT NULL AND _error IS NULL, coalesce(_result, 'null'), NULL) AS _new"
    transformed_df = rule.transform.apply(input_df).selectExpr("*", new_value_sql)

    has_failed = "_value IS NOT NULL AND _error IS NOT NULL"
    outcome = f"""CASE WHEN _value IS NULL THEN 'skipped'
                       WHEN _error IS NOT NULL THEN 'failed'
                       WHEN {plan_state.token(target)} = _result THEN 'unchanged'
                       ELSE 'changed' END"""
    step = f"struct(bigint({rule.number}) AS rule_no, {outcome} AS outcome, {tokens.as_string('_new')} AS written)"
    columns = {name: quote_identifier(name) for name in df.columns}
    columns["failed_rule"] = f"IF({has_failed}, bigint({rule.number}), failed_rule)"
    columns["rule_error"] = (
        f"IF({has_failed}, concat('transform: ', _error), rule_error)"
    )
    if "rule_steps" in columns:
        columns["rule_steps"] = (
            f"IF({is_eligible}, array_append(rule_steps, {step}), rule_steps)"
        )
    if plan_state.reaches(source):
        columns |= plan_state.write(target, "_new", rule.transform.result_types)
    return transformed_df.selectExpr(
        *(f"{sql} AS {quote_identifier(name)}" for name, sql in columns.items())
    )


def apply_rules(
    events_df: DataFrame,
    rules: Sequence[Rule],
    schemas: Schemas = WIRE_SCHEMAS,
    trace: bool = False,
) -> DataFrame:
    """Apply each event type's rules, in order, to the rows accepted by ``validate``.

    Each rule sees earlier results and is skipped if its path does not resolve. A failure stops processing
    for that event only, and sets ``failed_rule`` and ``rule_error``. The other events have their object
    columns updated and are serialized to ``event_json``. With ``trace``, ``rule_steps`` lists
    (rule_no, outcome, written) for every rule evaluated for an event.
    """
    status_columns = {"failed_rule": "bigint(NULL)", "rule_error": "string(NULL)"}
    if trace:
        status_columns["rule_steps"] = (
            "cast(array() AS array<struct<rule_no: bigint, outcome: string, written: string>>)"
        )
    plan_states = {
        name: _RulePlanState(fields, index)
        for index, (name, fields) in enumerate(schemas.items())
    }
    df = with_sql(events_df, status_columns)
    for rule in rules:
        if rule.event_type in plan_states:
            df = _apply_rule(df, rule, plan_states[rule.event_type])

    temp_columns = [
        column
        for plan_state in plan_states.values()
        for column in plan_state.columns.values()
    ]
    event_json = case_when(
        "event_type",
        {name: plan_state.json() for name, plan_state in plan_states.items()},
    )
    output_exprs = _build_updated_object_exprs(plan_states, schemas)
    output_exprs["event_json"] = tokens.restore_lone_surrogates(event_json)
    return with_sql(
        with_optimizer_barrier(df, *status_columns, *temp_columns), output_exprs
    ).drop(*temp_columns)
