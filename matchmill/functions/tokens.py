"""Strict, type-preserving JSON access on top of ``from_json``.

Validation must distinguish ``5``, ``5.0`` and ``"5"``. A typed ``from_json`` turns mismatches into
null, and VARIANT loses a number's original notation. Every value is therefore read as text, after a
plain ``replace`` inserts a space after each quote. After a closing quote the space is ignored; after
an opening quote it acts as a *marker* that identifies the value as a string.

An object is thus parsed into marked keys and **tokens**, whose first character indicates the type:

    string   `` abc``     integer  ``5``      object  ``{...}``    boolean  ``true``
    null     SQL null     number   ``5.0``    array   ``[...]``

Numbers keep their exact value. The parser converts those with a fraction or exponent to doubles, so
any that could lose precision are quoted beforehand, without the marker, and are preserved verbatim.

The helpers take and return SQL strings, because a schema expands to hundreds of expression nodes, which
Spark parses far faster than Python can send them to the JVM one by one.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence

from matchmill.functions.sql_text import quote_identifier, let, literal

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt',"
    f" 'maxNumLen', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}')"
)
MEMBER_MAP_TYPE = "map<string,string>"

# Matches a number with an exponent, or with at least eight digits on one side of the decimal point.
_PRECISION_LOSS_PATTERN = (
    r"[.eE](?<=[0-9].)(?:(?<=[eE])[-+0-9]|(?<=[0-9]{8}\.)|[0-9]{8})"
)
# Longer input may contain an integer that the parser would take quadratic time to convert.
_SHORT_TEXT_BYTES = 2000
_NEXT_UNSAFE_NUMBER_PATTERN = (
    r'\G((?:"[^"]*+"|[^"0-9-]++|-?[0-9]{1,18}+(?![.eE0-9]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*+(?:[,\]}]|\z))"
)

# JSON can contain an escaped lone surrogate (e.g. when a client truncates an emoji), which Spark would read as '?'.
# Tokens store it as a placeholder: a private-use character encoding its four hex digits, between two sentinels.
# The sentinel is a Unicode noncharacter, reserved for internal use. Sentinels in the input get a placeholder too.
_SENTINEL = "\ufdd0"
_SENTINEL_PLACEHOLDER = f"{_SENTINEL}\U0010f4d0{_SENTINEL}"
_NEEDS_PLACEHOLDER_PATTERN = (
    r"\\u(?i:(?=d[89ab](?!..\\ud[c-f])|(?<!\\ud[89ab]..\\u)d[c-f]|fdd0))(..)(..)"
)

# The parser rejects keys longer than 50,000 characters, and Spark has no option to raise the limit.
_LONG_OR_OTHER_STRING_PATTERN = r'(" )(?=[^"]{40000})(?:[^"\\\x00-\x1f]++|\\[/bfnrt]|\\u\p{XDigit}{4})*+(")|("[^"]*+")'


def _mask_escaped_quotes(text: str) -> str:
    return rf"""replace(replace({text}, '\\\\', '\\u005c'), '\\"', '\\u0022')"""


def _add_token_markers(text: str) -> str:
    sanitized = f"replace({text}, '{_SENTINEL}', '{_SENTINEL_PLACEHOLDER}')"
    placeholder = rf"{_SENTINEL}\\uDB$1\\uDC$2{_SENTINEL}"
    escaped = f"regexp_replace({_mask_escaped_quotes(sanitized)}, r'{_NEEDS_PLACEHOLDER_PATTERN}', r'{placeholder}')"
    marked = (
        rf"""replace(IF(contains({text}, '\\'), {escaped}, {sanitized}), '"', '" ')"""
    )
    quoted = (
        f"""regexp_replace({marked}, r'{_NEXT_UNSAFE_NUMBER_PATTERN}', r'$1"$2"')"""
    )
    return f"IF(octet_length({text}) > {_SHORT_TEXT_BYTES} OR {text} RLIKE r'{_PRECISION_LOSS_PATTERN}', {quoted}, {marked})"


def _strip_token_markers(text: str) -> str:
    restored = rf"regexp_replace({_mask_escaped_quotes(text)}, r'{_SENTINEL}\\uDB(..)\\uDC(..){_SENTINEL}', r'\\u$1$2')"
    unquoted = f"""regexp_replace({restored}, r'"([-0-9][^"]*)"', r'$1')"""
    return rf"""replace(replace(replace({unquoted}, '" ', '"'), '\\u0022', '\\"'), '\\u005c', '\\\\')"""


def restore_lone_surrogates(json_text: str) -> str:
    """Replace each placeholder with its original escape sequence in JSON text built from string tokens."""
    escape = r"format_string(r'\u%02X%02X', shiftright(ascii(piece) - 65536, 10) % 256, ascii(piece) % 256)"
    parts = f"transform(split(built, '{_SENTINEL}'), (piece, at) -> IF(at % 2 = 1, {escape}, piece))"
    return let(
        "built",
        json_text,
        f"IF(contains(built, '{_SENTINEL}'), array_join({parts}, ''), built)",
    )


def string_length(token: str) -> str:
    """Return the length of a string token in code points, counting each placeholder as one."""
    return f"(char_length(replace({token}, '{_SENTINEL}')) - 1)"


def object_type(keys: Iterable[str]) -> str:
    """Build the struct type holding an object's tokens for the given keys. Duplicate JSON keys use the last value."""
    return (
        "struct<"
        + ", ".join(f"{quote_identifier(' ' + key)}: string" for key in keys)
        + ">"
    )


def parse(text: str, value_type: str = "string") -> str:
    """Parse JSON as a token, ``object_type`` or ``MEMBER_MAP_TYPE``; return null unless it is exactly one such value.

    ``from_json`` ignores trailing content, so the text is wrapped in a document that only parses if the
    text is exactly one value. Marked input cannot forge the wrapper's final, unmarked key.

    The result is also null if a token nests deeper than 1,000 levels or a key exceeds 50,000 characters.
    """
    wrapped = f"""concat('{{"items":[', IF(is_valid_utf8({text}), {_add_token_markers(text)}, NULL), ',null],"end":true}}')"""
    schema = literal(f"items array<{value_type}>, end boolean, corrupt string")
    is_valid = "doc.corrupt IS NULL AND doc.end AND size(doc.items) = 2"
    return let(
        "doc",
        f"from_json({wrapped}, {schema}, {_STRICT_OPTIONS})",
        f"IF({is_valid}, doc.items[0], NULL)",
    )


def is_json(text: str) -> str:
    """Check whether well-formed text is exactly one strict JSON value, with no limit on depth or key length.

    The parser only skips over the text, once as an array element and once as an object member. Only a single value
    is valid in both positions.
    """
    shortened = f"regexp_replace({_add_token_markers(text)}, r'{_LONG_OR_OTHER_STRING_PATTERN}', r'$1$2$3')"
    wrapped = let(
        "part",
        shortened,
        """concat('{"skip":[[', part, '],{"as":', part, '}],"end":true}')""",
    )
    parsed = f"from_json({wrapped}, 'end boolean, corrupt string', {_STRICT_OPTIONS})"
    return let("doc", parsed, "coalesce(doc.corrupt IS NULL AND doc.end, false)")


def parse_object(token: str, keys: Iterable[str]) -> str:
    """Parse an object token into an ``object_type`` struct; return null for any other token."""
    return f"IF({is_object(token)}, from_json({token}, {literal(object_type(keys))}, {_STRICT_OPTIONS}), NULL)"


def get_member(parent: str, key: str) -> str:
    """Return the token for ``key`` in an ``object_type`` struct, or null if it is missing or a JSON null."""
    return f"{parent}.{quote_identifier(' ' + key)}"


def make_object(members: Mapping[str, str]) -> str:
    """Build an ``object_type`` struct from the given tokens."""
    return (
        "named_struct("
        + ", ".join(f"{literal(' ' + key)}, {token}" for key, token in members.items())
        + ")"
    )


def parse_members(token: str) -> str:
    """Parse an object token as ``MEMBER_MAP_TYPE``; return null for any other token."""
    return f"IF({is_object(token)}, from_json({token}, '{MEMBER_MAP_TYPE}', {_STRICT_OPTIONS}), NULL)"


def member_keys(members: str) -> str:
    return f"transform(map_keys({members}), marked -> substr(marked, 2))"


def get_nested_member(token: str, path: Sequence[str]) -> str:
    """Return the token at a key path in an object token, or null if the path does not exist."""
    for key in path:
        token = let(
            "above", token, get_member(f"({parse_object('above', [key])})", key)
        )
    return token


def with_member(token: str, path: Sequence[str], value: str) -> str:
    """Return the object token with ``path`` set to the token ``value``. All parent keys must exist."""
    if not path:
        return value
    alias = f"object_{len(path)}"
    updated = f"struct({literal(path[0])} AS key, {with_member(get_nested_member(alias, path[:1]), path[1:], value)} AS token)"
    pairs = f"array_append(filter({member_entries(alias)}, pair -> pair.key != {literal(path[0])}), {updated})"
    needs_quotes = f"{is_string('pair.token')} OR {is_number('pair.token')}"
    text = f"IF({needs_quotes}, {quote_json_string('pair.token')}, coalesce(pair.token, 'null'))"
    members = f"transform({pairs}, pair -> concat({quote_json_string(string_token('pair.key'))}, ':', {text}))"
    return let(alias, token, f"concat('{{', array_join({members}, ','), '}}')")


def member_entries(token: str) -> str:
    """Return the (key, token) pairs of an object token whose keys are not known in advance."""
    is_last = (
        "at + array_position(reverse(map_keys(members)), entry.key) = size(members)"
    )
    deduped_entries = f"""IF(size(array_distinct(map_keys(members))) = size(members),
                          map_entries(members),
                          filter(map_entries(members), (entry, at) -> {is_last}))"""
    pairs = f"transform({deduped_entries}, entry -> struct(substr(entry.key, 2) AS key, entry.value AS token))"
    return let("members", parse_members(token), pairs)


def is_string(token: str) -> str:
    return f"startswith({token}, ' ')"


def is_number(token: str) -> str:
    """Check for a number by sort order: strings sort before the minus sign, and all other types after the digits."""
    return f"({token} >= '-' AND {token} < ':')"


def is_integer(token: str) -> str:
    return f"({is_number(token)} AND NOT (contains({token}, '.') OR contains({token}, 'e') OR contains({token}, 'E')))"


def is_boolean(token: str) -> str:
    return f"({token} IN ('true', 'false'))"


def is_object(token: str) -> str:
    return f"startswith({token}, '{{')"


def is_array(token: str) -> str:
    return f"startswith({token}, '[')"


# Integers also pass the number check, so "integer" must come before "number".
TYPE_TESTS = {
    "string": is_string,
    "integer": is_integer,
    "number": is_number,
    "boolean": is_boolean,
    "object": is_object,
    "array": is_array,
}


def json_type(token: str) -> str:
    """Return the name of a token's JSON type."""
    cases = " ".join(
        f"WHEN {predicate(token)} THEN '{name}'"
        for name, predicate in TYPE_TESTS.items()
    )
    return f"CASE {cases} ELSE 'null' END"


def as_string(token: str) -> str:
    return f"IF({is_string(token)}, substr({token}, 2), NULL)"


def as_long(token: str) -> str:
    return f"IF({is_integer(token)}, try_cast({token} AS bigint), NULL)"


def as_double(token: str) -> str:
    return f"IF({is_number(token)}, try_cast({token} AS double), NULL)"


def as_id(token: str) -> str:
    """Normalize a string or integer token to a string id, so that ``7`` and ``"7"`` are equal."""
    return f"IF({is_integer(token)}, {token}, {as_string(token)})"


def string_token(text: str) -> str:
    return f"concat(' ', {text})"


def quote_json_string(text: str) -> str:
    """Serialize a string as JSON. Most strings need no escaping and bypass the encoder."""
    needs_escapes = rf"""{text} RLIKE r'["\\\x00-\x1f]'"""
    return f"""IF({needs_escapes}, btrim(to_json(array({text})), '[]'), concat('"', {text}, '"'))"""


def to_json(token: str, types: Collection[str] = tuple(TYPE_TESTS)) -> str:
    """Serialize a token as standard JSON. Restricting ``types`` to its possible types keeps the expression small."""
    cases = []
    if "string" in types:
        cases.append(
            f"WHEN {is_string(token)} THEN {quote_json_string(f'substr({token}, 2)')}"
        )
    if "object" in types or "array" in types:
        cases.append(
            f"WHEN {is_object(token)} OR {is_array(token)} THEN {_strip_token_markers(token)}"
        )
    return f"CASE {' '.join(cases)} ELSE {token} END" if cases else token


def object_json(members: Mapping[str, str]) -> str:
    """Build a JSON object string from already serialized member values, omitting null members."""
    pairs = (
        f"concat({literal(json.dumps(key) + ':')}, {text})"
        for key, text in members.items()
    )
    return f"concat('{{', concat_ws(',', {', '.join(pairs)}), '}}')"
