"""Parse and serialize JSON string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.arrays import let


def parse_json_strict(text: Column, data_type: str, allow_nan: bool = False) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning null for any other input.

    ``from_json`` ignores trailing content and returns partial results for truncated objects. To detect both, the text
    is wrapped as the first member of a two-member envelope. The second is a sentinel keyed by a hash of the text, which
    the text itself cannot contain, so it is parsed as the second key only if the text is one complete value.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
        "columnNameOfCorruptRecord": "broken",
    }
    sentinel_key = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"members":{"value":'),
        text,
        F.lit(',"'),
        sentinel_key,
        F.lit('":null}}'),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (F.get(F.map_keys(parsed["members"]), 1) == sentinel_key) & parsed[
            "broken"
        ].isNull()
        return F.when(is_valid, parsed["members"]["value"])

    return let(
        F.from_json(
            wrapped, f"members map<string, {data_type}>, broken string", options
        ),
        unwrap_if_valid,
    )


def parse_keywords(text: Column) -> Column:
    """Parse a JSON array of keywords without normalizing them, returning null for invalid input."""
    return parse_json_strict(text, "array<string>")


def parse_embedding(text: Column) -> Column:
    """Parse a JSON float array, or return null if invalid. NaN and infinity are left for store validation to reject."""
    return parse_json_strict(text, "array<float>", allow_nan=True)


def to_json_object(*fields: str) -> Column:
    """Serialize the given columns as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
