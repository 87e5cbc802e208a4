"""Strict XML parsing for string columns, adding the well-formedness checks that ``from_xml`` skips."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.arrays import let

_XML_MISC = r"\s++|<!--.*?-->|<\?(?!xml[\s?])[\w.:-]++(?:\s.*?)?\?>"
_DECLARATION = r"""<\?xml(?:\s+(?:version|encoding|standalone)\s*=\s*(?:"[\w.-]*"|'[\w.-]*'))++\s*\?>"""
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_DOCTYPE = (
    rf"<!DOCTYPE(?:{_QUOTED}|[^>\[])*+(?:\[(?:<!--.*?-->|{_QUOTED}|[^\]])*+\]\s*)?>"
)
_PROLOG = rf"(?s)\A\ufeff?(?:{_DECLARATION})?(?:{_XML_MISC}|{_DOCTYPE})*+"
_UNPARSED_SECTION = r"<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"
_ENTITY = rf"(?s)<!--.*?-->|<!ENTITY\s+([^\s%]+)\s+({_QUOTED})\s*>|{_QUOTED}"

# Guard against entity expansion attacks (billion laughs): documents over these limits are treated as unparseable.
_MAX_ENTITY_DEPTH = 8
_MAX_ENTITY_EXPANSION_BYTES = 8 * 2**20


def parse_document(
    document: Column,
    root: str,
    schema: str,
    element_names: Iterable[str],
    extract: Callable[[Column], Column],
) -> Column:
    """Parse the ``root`` element and apply ``extract`` to it. Returns null for malformed XML or a different root.

    ``schema`` defines the root's struct fields, with attributes prefixed by ``@``. ``element_names`` lists the elements
    it references. ``from_xml`` neither checks the root's name nor reads past its end, so the document is parsed inside
    a wrapper element.
    """

    def extract_if_well_formed(wrapper: Column) -> Column:
        is_well_formed = (
            wrapper["complete"]
            & wrapper["broken"].isNull()
            & (F.size(wrapper[root]) == 1)
        )
        return F.when(is_well_formed, extract(F.get(wrapper[root], 0)))

    prefixed = F.regexp_replace(document, rf"{_PROLOG}(?=<{root}[\s/>])", "<poll>")
    expanded = F.when(
        document.contains("<!ENTITY"), _expand_entities(prefixed, document)
    ).otherwise(prefixed)
    wrapped = F.concat(
        _rename_case_conflicts(expanded, [root, *element_names]),
        F.lit("<complete>true</complete></poll>"),
    )
    options = {
        "columnNameOfCorruptRecord": "broken",
        "ignoreSurroundingSpaces": "false",
        "attributePrefix": "@",
    }
    parsed = F.from_xml(
        wrapped,
        f"`{root}` array<struct<{schema}>>, complete boolean, broken string",
        options,
    )
    epilog = rf"(?s)<(?:/{root}\s*|{root}[^<>]*/)>(?:{_XML_MISC})*+\z"
    ends_with_root = (
        document.endswith(f"</{root}>\n")
        | document.endswith(f"</{root}>")
        | document.rlike(epilog)
    )
    return F.when(ends_with_root, let(parsed, extract_if_well_formed))


def _rename_case_conflicts(text: Column, element_names: Iterable[str]) -> Column:
    """Rename elements that differ from one of ``element_names`` only in case, as ``from_xml`` is case-insensitive."""
    tag = rf"/?(?:{'|'.join(element_names)})[\s/>]"
    return F.regexp_replace(
        text,
        rf"(?s)\G(?:[^<]++|<{tag}|{_UNPARSED_SECTION}|<(?!(?i:{tag})))*+</?",
        "$0_",
    )


def _expand_entities(text: Column, document: Column) -> Column:
    """Expand references in ``text`` to the internal entities of ``document``. External entities are never fetched."""

    def expand(entities: Column) -> Column:
        def resolve_token(token: Column) -> Column:
            position = F.array_position(entities["references"], token).cast("int")
            return F.coalesce(F.get(entities["values"], position - 1), token)

        def concat_if_within_limit(tokens: Column) -> Column:
            size = F.aggregate(
                tokens,
                F.lit(0).cast("bigint"),
                lambda acc, token: acc + F.octet_length(token),
            )
            return F.when(
                size <= F.octet_length(document) + _MAX_ENTITY_EXPANSION_BYTES,
                F.array_join(tokens, ""),
            )

        def expand_one_level(current: Column, _: Column) -> Column:
            tokens = F.regexp_extract_all(
                current, F.lit(rf"(?s){_UNPARSED_SECTION}|&[^&;<\s]++;|[^&<]++|."), 0
            )
            return let(F.transform(tokens, resolve_token), concat_if_within_limit)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_ENTITY_DEPTH)), text, expand_one_level
        )

    def decode_value(quoted: Column) -> Column:
        # Character references are decoded when an entity is declared, so those for "<" and "&" become markup.
        unquoted = F.regexp_replace(
            quoted.substr(F.lit(2), F.length(quoted) - 2), "&#(?:0*60|x0*3[cC]);", "<"
        )
        return F.regexp_replace(unquoted, "&#(?:0*38|x0*26);", "&")

    names, values = (
        F.regexp_extract_all(F.regexp_extract(document, _PROLOG, 0), F.lit(_ENTITY), n)
        for n in (1, 2)
    )
    references = F.transform(names, lambda name: F.concat(F.lit("&"), name, F.lit(";")))
    return let(
        F.struct(
            references.alias("references"),
            F.transform(values, decode_value).alias("values"),
        ),
        expand,
    )
