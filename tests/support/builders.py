"""Builders for small test datasets. All articles, sites and people are fictional."""

import json
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from newsflow.schemas import RECORD_FIELDS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_VECTOR = pa.list_(pa.float32())
_ARTICLE = {
    "title": _TEXT,
    "writer": _TEXT,
    "write_date": _TIME,
    "category": _TEXT,
    "content": _TEXT,
    "url": _TEXT,
    "keywords": pa.list_(_TEXT),
    "embedding": _VECTOR,
}
COLUMNS = {
    "feed_polls": {
        "poll_id": _ID,
        "feed_url": _TEXT,
        "polled_at": _TIME,
        "feed_xml": _TEXT,
    },
    "page_responses": {
        "fetch_id": _ID,
        "url": _TEXT,
        "fetched_at": _TIME,
        "http_status": pa.int32(),
        "html": _TEXT,
    },
    "topic_messages": {"seq": _ID, "sent_at": _TIME, "payload": _TEXT},
    "model_replies": {
        "seq": _ID,
        "replied_at": _TIME,
        "category_reply": _TEXT,
        "keyword_reply": _TEXT,
        "embedding": _VECTOR,
    },
    "article_store": {"id": _ID, **_ARTICLE},
    "search_index": {
        "index_id": _TEXT,
        "id": _ID,
        "doc": pa.struct({**_ARTICLE, "write_date": _TEXT}),
    },
    "landing_files": {"file_name": _TEXT, "landed_at": _TIME, "body": _TEXT},
    "archive_records": {
        "file_name": _TEXT,
        "landed_at": _TIME,
        "archived_at": _TIME,
        **dict.fromkeys(RECORD_FIELDS, _TEXT),
    },
    "category_terms": {"term": _TEXT, "category": _TEXT, "weight": pa.int32()},
    "token_ranks": {"token_rank": _ID, "token_bytes": pa.binary()},
}

NOON = datetime(2024, 1, 2, 12)


def write_dataset(folder: Path, **tables: list) -> str:
    """Write every table to Parquet from dict or tuple rows. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (64 - len(leading_values))]


def item(**children: str | None) -> str:
    """Build an RSS item, mapping names like ``dc_date`` to ``dc:date`` and omitting children that are None."""
    elements = {
        name.replace("_", ":"): text
        for name, text in children.items()
        if text is not None
    }
    return (
        "<item>"
        + "".join(f"<{name}>{escape(text)}</{name}>" for name, text in elements.items())
        + "</item>"
    )


def rss(*items: str) -> str:
    channel = f"<channel><title>Feed</title><link>https://feed.example/</link>{''.join(items)}</channel>"
    return f'<?xml version="1.0"?>\n<rss xmlns:dc="https://ns.example/dc/">{channel}</rss>\n'


def page(*paragraphs: str) -> str:
    body = "".join(f'<p class="content_text text-l">{text}</p>' for text in paragraphs)
    return f"<html><body>{body}</body></html>"


def payload(**fields: object) -> str:
    return json.dumps(
        {
            "title": "제목",
            "link": "https://a.example/1",
            "summary": "요약",
            "published": "",
            **fields,
        }
    )


def article(id: int, **fields: object) -> dict:
    defaults = {
        "title": f"title {id}",
        "writer": "writer",
        "write_date": NOON,
        "category": "경제",
        "content": "some text",
        "url": f"https://a.example/{id}",
        "keywords": ["news"],
        "embedding": vector(1.0),
    }
    return {"id": id, **defaults, **fields}


def document(index_id: str, stored_article: dict, **fields: object) -> dict:
    doc = {name: stored_article[name] for name in _ARTICLE} | {
        "write_date": stored_article["write_date"].isoformat()
    }
    return {"index_id": index_id, "id": stored_article["id"], "doc": doc | fields}


def record(**fields: object) -> dict:
    defaults = {
        "title": "제목",
        "writer": "writer",
        "write_date": NOON.isoformat(),
        "category": "경제",
        "content": "some text",
        "link": "https://a.example/1",
        "keywords": '["news"]',
        "embedding": json.dumps(vector(1.0)),
    }
    return defaults | fields


def landing_file(name: str, landed_at: datetime = NOON, **fields: str | None) -> tuple:
    return name, landed_at, json.dumps(record(**fields), indent=2, ensure_ascii=False)
