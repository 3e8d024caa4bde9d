"""The JSON envelope of an edit message: schema, strict options and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level keys an edit record knows: the four envelope fields followed by
# the seven fields derived from the edit line, which are accepted and ignored.
KNOWN_ENVELOPE_KEYS = (
    "channel", "raw", "time", "source",
    "title", "user", "unparsedFlags", "diffBytes", "diffUrl", "summary", "flags",
)

# Statuses in the order they are tested; the first that applies wins.
STATUSES = ("bad_json", "unknown_field", "missing_raw", "not_edit", "bad_size", "ok")
# Error statuses: such messages are quarantined, or stop a fail-fast job.
ERROR_STATUSES = ("bad_json", "unknown_field", "missing_raw", "bad_size")

CORRUPT_FIELD = "_corrupt_record"
# Envelope fields read as text; ``time`` is cast afterwards so that integer
# text such as "12" is accepted like a number.
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("channel", "raw", "time", "source")]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)
# Strict JSON: double quotes only, no NaN, no leading zeros, no raw control
# characters inside strings.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}
JSON_WHITESPACE = " \t\n\r"


def parse_envelope(text: Column) -> Column:
    """The envelope struct of a message text, with a corrupt-record field."""
    return F.from_json(text, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)


def is_json_object(text: Column, envelope: Column) -> Column:
    """True when ``text`` is one JSON object in strict syntax.

    The parser stops after the first value, so the text must also begin with
    ``{`` and end with ``}`` once JSON white space is stripped. Wrapped in
    brackets it must be an array of exactly one element, and as the value of a
    key it must leave an object of exactly that key: nothing may follow the
    object, be it a second one, a closing bracket or both. Where the only closing
    brace is the last character, the object ends there and needs neither test; most
    texts are like that without white space around them, and aren't trimmed either.
    """
    plain = text.startswith("{") & (F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1)
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    ends_last = F.instr(trimmed, "}") == F.length(trimmed)
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    alone = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))
    whole = (
        trimmed.startswith("{")
        & trimmed.endswith("}")
        & (ends_last | (F.coalesce(single, F.lit(False)) & F.coalesce(alone, F.lit(False))))
    )
    return text.isNotNull() & envelope.isNotNull() & envelope[CORRUPT_FIELD].isNull() & F.when(plain, True).otherwise(whole)
