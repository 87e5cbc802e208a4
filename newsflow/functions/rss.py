"""Parse RSS 2.0, RSS 1.0 and Atom feeds into a common five-field entry schema, preserving document order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.arrays import let
from newsflow.functions.text import strip
from newsflow.functions.xml_text import parse_document

# Maps each entry field to its source elements within an item, in priority order.
ENTRY_ELEMENTS = {
    "title": ("title",),
    "link": ("link",),
    "summary": ("description",),
    "published": ("dc:date", "pubDate"),
    "author": ("author", "dc:creator"),
}

_ITEM_CHILDREN = [
    element for elements in ENTRY_ELEMENTS.values() for element in elements
]
_ITEMS_SCHEMA = f"item array<struct<{', '.join(f'`{element}` string' for element in _ITEM_CHILDREN)}>>"
_ATOM_ELEMENTS = ("entry", "title", "link", "summary", "updated", "author", "name")
_ATOM_ENTRIES_SCHEMA = (
    "entry array<struct<title string, link array<struct<`@rel` string, `@href` string>>, summary string, "
    "updated string, author array<struct<name string>>>>"
)


def parse_rss_entries(document: Column) -> Column:
    """The ``rss/channel/item`` elements; null unless the document is well-formed RSS 2.0."""

    def extract_entries(root: Column) -> Column:
        return F.transform(
            F.flatten(F.array_compact(F.coalesce(root["channel"]["item"], F.array()))),
            _item_to_entry,
        )

    channels_schema = f"channel array<struct<{_ITEMS_SCHEMA}>>"
    return parse_document(
        document,
        "rss",
        channels_schema,
        ["channel", "item", *_ITEM_CHILDREN],
        extract_entries,
    )


def parse_rdf_entries(document: Column) -> Column:
    """Parse the ``rdf:RDF/item`` elements. Returns null unless the document is well-formed RSS 1.0."""

    def extract_entries(root: Column) -> Column:
        return F.transform(F.coalesce(root["item"], F.array()), _item_to_entry)

    return parse_document(
        document, "rdf:RDF", _ITEMS_SCHEMA, ["item", *_ITEM_CHILDREN], extract_entries
    )


def parse_atom_entries(document: Column) -> Column:
    """Parse the ``feed/entry`` elements. Returns null unless the document is well-formed Atom."""

    def to_entry(element: Column) -> Column:
        alternates = F.filter(
            element["link"],
            lambda link: F.coalesce(link["@rel"] == "alternate", F.lit(True)),
        )
        link = F.get(alternates, 0)["@href"]
        author = F.get(element["author"], 0)["name"]
        return _build_entry(
            (element["title"], link, element["summary"], element["updated"], author)
        )

    def extract_entries(root: Column) -> Column:
        return F.transform(F.coalesce(root["entry"], F.array()), to_entry)

    return parse_document(
        document, "feed", _ATOM_ENTRIES_SCHEMA, _ATOM_ELEMENTS, extract_entries
    )


FEED_FORMATS = {
    "rss2": parse_rss_entries,
    "rss1": parse_rdf_entries,
    "atom": parse_atom_entries,
}
DEFAULT_FORMATS = ("rss2",)


def parse_feed(document: Column, formats: Sequence[str] = DEFAULT_FORMATS) -> Column:
    """Parse a feed into ``(format, entries)`` based on its root element, or null if it matches none of ``formats``."""

    def parse_as(format_name: str) -> Column:
        def tag_with_format(entries: Column) -> Column:
            parsed = entries.isNotNull()
            return F.when(
                parsed,
                F.struct(
                    F.when(parsed, format_name).alias("format"),
                    entries.alias("entries"),
                ),
            )

        return let(FEED_FORMATS[format_name](document), tag_with_format)

    return F.coalesce(*map(parse_as, formats))


def _item_to_entry(item: Column) -> Column:
    return _build_entry(
        F.coalesce(*(item[name] for name in names)) for names in ENTRY_ELEMENTS.values()
    )


def _build_entry(values: Iterable[Column]) -> Column:
    return F.struct(
        *(strip(value).alias(field) for field, value in zip(ENTRY_ELEMENTS, values))
    )
