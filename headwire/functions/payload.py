"""JSON payload expressions: lenient decoding, strict member typing, encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwire.functions.times import parse_event_time, utc_iso_text

# Closes the one-element array that a payload is read in (see ``_elements``).
_END = T.StructField("_end", T.StringType(), True)

# Lenient reading: members as text.  A JSON string gives its value, any other
# JSON value its text as written; unknown members are skipped.  The time is a
# variant, because a string and a number follow different rules.
_LENIENT_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("id", "headline", "source")]
    + [T.StructField("timestamp", T.VariantType(), True), _END]))

# Strict reading: every member as a variant, so its JSON type can be tested.
_TYPED_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(n, T.VariantType(), True) for n in ("id", "headline", "source", "timestamp")] + [_END]))

# Reading whatever members there are.
_ANY_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.VariantType()))

_TEXT_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _elements(text: Column, schema: T.ArrayType) -> Column:
    """The payload as first element of a JSON array that a known object ends.

    Spark's reader stops after the first value of a text, so trailing text
    would go unnoticed; inside an array it breaks the array or adds elements.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')), schema, _PARSE_OPTIONS)


def lenient_members(text: Column) -> Column:
    """The parsed payload with members as text; read it with ``is_object`` and ``member``."""
    return _elements(text, _LENIENT_SCHEMA)


def typed_members(text: Column) -> Column:
    """The parsed payload with members as variants; read it with ``is_object`` and ``member``."""
    return _elements(text, _TYPED_SCHEMA)


def member_types(text: Column) -> Column:
    """Array of ``member, type`` for the members of a payload; NULL when it isn't one JSON object.

    Types are those of ``json_type``.  A repeated name counts once.
    """
    def typed(members: Column) -> Column:
        return F.transform(F.array_distinct(F.map_keys(members)),
                           lambda name: F.struct(name.alias("member"), json_type(members[name]).alias("type")))

    def one_object(elements: Column) -> Column:
        return (F.size(elements) == 2) & F.map_contains_key(F.get(elements, F.lit(1)), "_end")

    return F.get(F.transform(F.filter(F.array(_elements(text, _ANY_SCHEMA)), one_object),
                             lambda e: typed(F.get(e, F.lit(0)))), F.lit(0))


def is_object(parsed: Column) -> Column:
    """True when the parsed text was exactly one JSON object."""
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
                      & (F.get(parsed, F.lit(1))["_end"] == "1"), F.lit(False))


def member(parsed: Column, name: str) -> Column:
    """Member ``name`` of a parsed payload; only meaningful where ``is_object`` holds."""
    return F.get(parsed, F.lit(0))[name]


def repeats_member(text: Column) -> Column:
    """Whether an object names one of its own members twice; names inside its members don't count."""
    names = F.map_keys(F.get(_elements(text, _TEXT_SCHEMA), F.lit(0)))
    return F.transform(F.array(names), lambda n: F.size(F.array_distinct(n)) < F.size(n))[0]


def as_written(text: Column, name: str, value: Column) -> Column:
    """``value``, read from the member ``name`` of the payload ``text``, with a number's digits as they stand there.

    Spark's readers rewrite fractions and exponents (7.50 becomes 7.5), so
    these are looked up in the payload: the number after the name that is
    equal to the value.
    """
    found = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(found, lambda number: number.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(r"^-?[0-9]+(\.|[eE]|[0-9]{15})"), F.coalesce(F.get(same, F.lit(0)), value)).otherwise(value)


def event_from_members(parsed: Column, text: Column) -> list[Column]:
    """The four event columns from ``lenient_members`` of ``text``; all NULL unless an object.

    Missing and JSON-null members are NULL; the time member follows
    ``parse_event_time`` and a bad time leaves the other columns alone.
    """
    ok = is_object(parsed)
    time = member(parsed, "timestamp")
    return [
        *[F.when(ok, as_written(text, name, member(parsed, name))).alias(name) for name in ("id", "headline", "source")],
        F.when(ok, parse_event_time(variant_text(time), numbers=json_type(time) == "NUMBER")).alias("timestamp"),
    ]


def json_type(member: Column) -> Column:
    """JSON type of a variant member: STRING, NUMBER, NULL, BOOLEAN, OBJECT, ARRAY; NULL if absent."""
    t = F.schema_of_variant(member)
    return (F.when(t == "STRING", "STRING")
             .when(t == "VOID", "NULL")
             .when(t == "BOOLEAN", "BOOLEAN")
             .when(t.startswith("OBJECT"), "OBJECT")
             .when(t.startswith("ARRAY"), "ARRAY")
             .when(t.isNotNull(), "NUMBER"))


def variant_text(member: Column) -> Column:
    """A variant member's string value, or the text of a number."""
    return F.variant_get(member, "$", "string")


def encode_event(id_: Column, headline: Column, source: Column, ts: Column, session_time_zone: str) -> Column:
    """UTF-8 JSON bytes of one event with exactly the four members, all strings.

    The time is written in UTC with six fraction digits and a 'Z'.
    """
    body = F.to_json(F.struct(id_.alias("id"), headline.alias("headline"), source.alias("source"),
                              utc_iso_text(ts, session_time_zone).alias("timestamp")))
    return F.encode(body, "UTF-8")
