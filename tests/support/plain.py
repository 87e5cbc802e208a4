"""Naive reference implementations, using standard parsers, for logic that cannot be expressed in SQL."""

import hashlib
import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta, timezone
from html.parser import HTMLParser
from types import SimpleNamespace
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq
import regex

from newsflow.rules import CATEGORIES, UNCLASSIFIED
from newsflow.sources.dataset import table_path


def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_iso_timestamp(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        parsed = (
            datetime.fromisoformat(text)
            if regex.fullmatch(pattern, text or "", regex.ASCII)
            else None
        )
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone(timedelta(hours=9))).replace(tzinfo=None)
        if parsed and parsed.tzinfo
        else parsed
    )


def parse_json_array(text: str | None) -> list | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def terms(text: str) -> list[str]:
    return regex.findall(r"\p{L}{2,}", " ".join(text.split()[:5000]).lower())


def top(counts: Counter, size: int) -> list[tuple]:
    return sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:size]


def frequent_terms(text: str) -> list[str]:
    return [term for term, _ in top(Counter(terms(text)), 5)]


def clean_keywords(keywords: list | None) -> set[str]:
    return {keyword.strip() for keyword in keywords or [] if keyword} - {""}


def is_full(vector: list | None) -> bool:
    return (
        vector is not None
        and len(vector) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def load_articles_with_unit_embeddings(
    data_dir: str,
) -> tuple[list[SimpleNamespace], np.ndarray]:
    """Return stored articles with a valid nonzero embedding, sorted by id, and their L2-normalised embeddings."""
    rows = [
        row
        for row in table(data_dir, "article_store")
        if is_full(row.embedding) and any(row.embedding)
    ]
    rows.sort(key=lambda row: row.id)
    vectors = np.array([row.embedding for row in rows]).reshape(-1, 64)
    return rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def entries(feed_xml: str | None) -> list[dict] | None:
    try:
        root = ElementTree.fromstring(feed_xml or "")
    except ElementTree.ParseError:
        return None
    if root.tag != "rss":
        return None

    def find_text(item: ElementTree.Element, *tags: str) -> str | None:
        candidates = (
            item.findtext(tag, namespaces={"dc": "https://ns.example/dc/"})
            for tag in tags
        )
        return next((value.strip() for value in candidates if value is not None), None)

    return [
        {
            "title": find_text(item, "title"),
            "link": find_text(item, "link"),
            "summary": find_text(item, "description"),
            "published": find_text(item, "dc:date", "pubDate"),
            "author": find_text(item, "author", "dc:creator"),
        }
        for item in root.findall("channel/item")
    ]


def polls(data_dir: str) -> list[SimpleNamespace]:
    """Load feed polls in arrival order, adding the parsed ``entries`` and a ``readable`` flag to each."""
    rows = sorted(
        table(data_dir, "feed_polls"), key=lambda poll: (poll.polled_at, poll.poll_id)
    )
    for poll in rows:
        parsed = entries(poll.feed_xml)
        poll.readable = parsed is not None
        poll.entries = [
            SimpleNamespace(poll=poll, item_no=i, **entry)
            for i, entry in enumerate(parsed or [], 1)
        ]
    return rows


def sightings(data_dir: str) -> list[SimpleNamespace]:
    return [entry for poll in polls(data_dir) for entry in poll.entries if entry.link]


class _ParagraphParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.texts, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.inside = dict(attrs).get("class") == "content_text text-l"
            self.texts += [""] * self.inside

    def handle_endtag(self, tag):
        self.inside &= tag != "p"

    def handle_data(self, data):
        if self.inside:
            self.texts[-1] += data


def paragraphs(html: str | None) -> list[str]:
    parser = _ParagraphParser()
    parser.feed(html or "")
    parser.close()
    return [text.strip() for text in parser.texts]


def responses(data_dir: str) -> list[SimpleNamespace]:
    """Load page responses in fetch order, adding the extracted ``body`` and a ``failed`` flag to each."""
    rows = sorted(
        table(data_dir, "page_responses"),
        key=lambda row: (row.fetched_at, row.fetch_id),
    )
    for row in rows:
        row.body, row.failed = (
            "\n\n".join(paragraphs(row.html)),
            row.http_status is None or row.http_status >= 400,
        )
    return rows


def load_crawled_articles(data_dir: str) -> list[SimpleNamespace]:
    """Return the first feed entry for each link, with ``content`` taken from the link's first response."""
    responses_by_url = group_by(responses(data_dir), lambda row: row.url)
    first_entries = [
        group[0]
        for group in group_by(sightings(data_dir), lambda entry: entry.link).values()
    ]
    for entry in first_entries:
        entry.content = next(
            ("" if row.failed else row.body for row in responses_by_url[entry.link]), ""
        )
    return first_entries


def build_lexicon_classifier(data_dir: str) -> Callable[[str], str]:
    rows = {
        (row.term, row.category, row.weight)
        for row in table(data_dir, "category_terms")
    }
    by_term = group_by(
        (row for row in rows if None not in row and row[1] in CATEGORIES),
        lambda row: row[0],
    )

    def classify(text: str) -> str:
        scores = Counter()
        for term in terms(text):
            for _, category, weight in by_term[term]:
                scores[category] += weight
        return next((category for category, _ in top(+scores, 1)), UNCLASSIFIED)

    return classify


def hashed_embedding(text: str, size: int) -> list[float]:
    vector = np.zeros(size)
    for term in terms(text):
        digest = hashlib.md5(term.encode()).hexdigest()
        vector[int(digest[:8], 16) % size] += 1 if digest[8] < "8" else -1
    return (vector / (np.linalg.norm(vector) or 1)).astype(np.float32).tolist()


def byte_pair_tokens(text: str, ranks: dict[bytes, int]) -> list[bytes]:
    tokens = []
    for piece in regex.split("(?= )", text):
        parts = [bytes([byte]) for byte in piece.encode()]
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        tokens += parts
    return tokens


def compute_pagerank(nodes: Iterable, weights: dict[tuple, float], base: float) -> dict:
    """Compute weighted PageRank by iterating ``score = base + 0.85 * inflow`` to convergence.

    ``weights`` must contain each edge in both directions.
    """
    node_index = {node: i for i, node in enumerate(nodes)}
    source, target = (
        np.array([node_index[edge[endpoint]] for edge in weights], dtype=int)
        for endpoint in (0, 1)
    )
    weight = np.array(list(weights.values()), dtype=float)
    transition_prob = weight / np.bincount(source, weight, len(node_index))[source]
    score = np.zeros(len(node_index))
    for _ in range(250):
        score = base + 0.85 * np.bincount(
            target, score[source] * transition_prob, len(node_index)
        )
    return dict(zip(node_index, score))


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = defaultdict(list)
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def stories(data_dir: str) -> list[tuple]:
    rows, unit_vectors = load_articles_with_unit_embeddings(data_dir)
    similar_pairs = [
        (rows[a], rows[b]) for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.8)
    ]
    edges = [
        (a.id, b.id)
        for a, b in similar_pairs
        if abs(a.write_date - b.write_date) <= timedelta(hours=48)
        and clean_keywords(a.keywords) & clean_keywords(b.keywords)
    ]
    articles = table(data_dir, "article_store")
    story_ids = connected_components([row.id for row in articles], edges)
    return [
        (row.id, story_id, len(members), min(member.write_date for member in members))
        for story_id, members in group_by(
            articles, lambda row: story_ids[row.id]
        ).items()
        for row in members
    ]
