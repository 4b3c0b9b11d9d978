"""Wire schemas that the quality gate validates each event type against."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

TYPE_KEY = "event-type"
INIT = "init"
PURCHASE = "in-app-purchase"
MATCH = "match"
EVENT_TYPES = (INIT, PURCHASE, MATCH)

# Fallback country for users and ids that cannot be resolved.
UNKNOWN = "UNKNOWN"

Scalar = str | float | bool


@dataclass(frozen=True)
class Field:
    """A property of a JSON object that allows no additional properties.

    ``types`` lists the allowed JSON types. ``minimum`` and ``maximum`` apply only to numbers, the length
    limits (in code points) and ``pattern`` (unanchored) only to strings, and ``fields`` only to objects.
    ``enum`` lists all allowed values.
    """

    name: str
    types: tuple[str, ...]
    minimum: float | None = None
    min_length: int | None = None
    max_length: int | None = None
    required: bool = True
    fields: tuple["Field", ...] = ()
    maximum: float | None = None
    pattern: str | None = None
    enum: Sequence[Scalar] | None = None


Schemas = Mapping[str, tuple[Field, ...]]
Path = tuple[str, ...]

# Maps each JSON Schema keyword to the Field attribute that it sets.
_KEYWORDS = {name: name for name in ("minimum", "maximum", "pattern", "enum")}
_KEYWORDS |= {"minLength": "min_length", "maxLength": "max_length"}


def _string_field(name: str, max_length: int) -> Field:
    return Field(name, ("string",), min_length=1, max_length=max_length)


def _integer_field(name: str, minimum: int = 0) -> Field:
    return Field(name, ("integer",), minimum=minimum)


# Field names and limits of the game's wire protocol.
_COMMON_FIELDS = (Field(TYPE_KEY, ("string",)), _integer_field("time"))
_USER_ID = Field(
    "user-id", ("string", "integer"), minimum=0, min_length=1, max_length=50
)
_POSTMATCH_INFO = (
    _integer_field("coin-balance-after-match"),
    _integer_field("level-after-match"),
    _string_field("device", 200),
    _string_field("platform", 10),
)
WIRE_SCHEMAS: Schemas = {
    INIT: (
        *_COMMON_FIELDS,
        _USER_ID,
        _string_field("country", 100),
        _string_field("platform", 100),
    ),
    PURCHASE: (
        *_COMMON_FIELDS,
        _USER_ID,
        Field("purchase_value", ("number",), minimum=0),
        _string_field("product-id", 100),
    ),
    MATCH: (
        *_COMMON_FIELDS,
        _string_field("user-a", 50),
        _string_field("user-b", 50),
        _string_field("winner", 50),
        _integer_field("game-tier", minimum=5),
        _integer_field("duration"),
        Field("user-a-postmatch-info", ("object",), fields=_POSTMATCH_INFO),
        Field(
            "user-b-postmatch-info", ("object",), fields=_POSTMATCH_INFO, required=False
        ),
    ),
}


def walk_fields(
    fields: tuple[Field, ...], parent_path: Path = ()
) -> Iterator[tuple[Path, Field]]:
    """Recursively yield ``(path, field)`` for every field, parents before their children."""
    for field in fields:
        path = (*parent_path, field.name)
        yield path, field
        yield from walk_fields(field.fields, path)


def get_schemas_for_type(event_type: str) -> Schemas:
    """Return the wire schemas filtered to one event type."""
    return {event_type: WIRE_SCHEMAS[event_type]}


def with_constraint(
    schemas: Schemas, event_type: str, path: str, **overrides: object
) -> Schemas:
    """Return a copy of the schemas with constraints overridden on one field, such as ``minimum=1``."""
    keys = tuple(path.split("."))
    if keys not in dict(walk_fields(schemas.get(event_type, ()))):
        raise ValueError(f"the schema of {event_type!r} has no field {path!r}")

    def apply_overrides(field: Field, remaining_path: Path) -> Field:
        if field.name != remaining_path[0]:
            return field
        if len(remaining_path) == 1:
            return replace(field, **overrides)
        return replace(
            field,
            fields=tuple(
                apply_overrides(child, remaining_path[1:]) for child in field.fields
            ),
        )

    return {
        **schemas,
        event_type: tuple(
            apply_overrides(field, keys) for field in schemas[event_type]
        ),
    }


def from_json_schemas(documents: Iterable[Mapping]) -> Schemas:
    """Parse draft-03 JSON Schema documents, each of which declares its event type in an ``event-type`` enum.

    Constraints that the gate cannot enforce raise ``ValueError`` rather than being ignored.
    """
    return {
        event_type: _field_from_json_schema(event_type, document).fields
        for document in documents
        for event_type in document["properties"][TYPE_KEY]["enum"]
    }


def to_json_schemas(schemas: Schemas) -> dict[str, dict]:
    """Return draft-03 JSON Schema documents, keyed by event type, that ``from_json_schemas`` can parse."""
    documents = {
        name: _field_to_json_schema(Field(name, ("object",), fields=fields))
        for name, fields in schemas.items()
    }
    for name, document in documents.items():
        document["properties"][TYPE_KEY]["enum"] = [name]
    return documents


def _field_to_json_schema(field: Field) -> dict:
    constraints = {
        keyword: getattr(field, constraint) for keyword, constraint in _KEYWORDS.items()
    }
    schema = {
        keyword: value for keyword, value in constraints.items() if value is not None
    }
    if field.fields:
        schema["properties"] = {
            child.name: _field_to_json_schema(child) for child in field.fields
        }
        schema["additionalProperties"] = False
    return {"type": list(field.types), "required": field.required, **schema}


def _field_from_json_schema(name: str, schema: Mapping) -> Field:
    base_keywords = {
        "$schema",
        "id",
        "title",
        "description",
        "type",
        "required",
        "properties",
        "additionalProperties",
    }
    if unsupported := schema.keys() - base_keywords - _KEYWORDS.keys():
        raise ValueError(f"{name}: unsupported keywords {sorted(unsupported)}")
    if not all(isinstance(value, Scalar | int) for value in schema.get("enum", ())):
        raise ValueError(f"{name}: an enum can list only strings, numbers and booleans")
    if "properties" in schema and schema.get("additionalProperties") is not False:
        raise ValueError(f"{name}: objects must set additionalProperties to false")
    inferred_types = (
        ("string", "number", "boolean")
        if "enum" in schema
        else "object" if "properties" in schema else "string"
    )
    types = schema.get("type", inferred_types)
    return Field(
        name,
        (types,) if isinstance(types, str) else tuple(types),
        required=schema.get("required", False),
        fields=tuple(
            _field_from_json_schema(key, child)
            for key, child in schema.get("properties", {}).items()
        ),
        **{
            constraint: schema.get(keyword) for keyword, constraint in _KEYWORDS.items()
        },
    )
