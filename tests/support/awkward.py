"""Generate a small dataset sampled from edge cases, so that ties, boundary values, duplicates and hot keys often co-occur.

All data is synthetic, and the malformed documents are intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support.builders import (
    NOON,
    article,
    document,
    item,
    landing_file,
    page,
    payload,
    record,
    rss,
    vector,
)

SAMPLE_WORDS = [
    "증시",
    "증시",
    "금리",
    "야구",
    "Bank",
    "BANK",
    "école",
    "a",
    "x1y",
    "7",
    "🌧",
    "ａｂ",
    "𝐚𝐛",
    "투표,",
    "aaaa",
]
SPACES = [" ", " ", "  ", "\n\n", "\u00a0", "\u3000", "\x1f", "\t"]
KEYWORDS = ["증시", "증시", " 증시", "금리", "Bank", "bank", "big  bank", "big bank"]
KEYWORDS += ["é", "e\u0301", "", " ", None, "ａ", "🌧"]
TITLES = [
    "속보",
    "속보!",
    "[단독] AI, 3.5% 상승 🌧",
    "",
    " ",
    "x" * 200,
    "🌧" * 200,
    "x" * 201,
    "Ⅳ ² a-b_c/d",
]
VALID_DATES = [
    "2024-01-02",
    "2024-01-02T23:59:59.999999",
    "2024-01-03T00:00:00+09:00",
    "2024-01-01T15:00Z",
    "2024-01-02 09:59:59.5-05:00",
    "2024-01-02T12:00:00+20:30",
    "2024-01-02T13:00:00",
    "2023-03-12T02:30:00",
    "1988-07-01T00:00:00Z",
]
INVALID_DATES = [
    "",
    "2024",
    "2024-02-30",
    "2024-01-02T24:00",
    " 2024-01-02",
    "2024-01-02\n",
    "2024-01-02Z",
]
INVALID_DATES += ["Tue, 02 Jan 2024"]
INVALID_VECTORS = [
    [],
    [1.0],
    vector(math.nan),
    vector(math.inf),
    vector(-math.inf),
    vector(None),
    vector(1.0) + [1.0],
]
INVALID_PAYLOADS = [
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "test-message",
    "{}",
    '{"title": "cut',
    "{'title': 'quoted'}",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    articles = [_random_article(rng, id) for id in range(-5, 260, 3)]
    messages = [
        (seq, _random_timestamp(rng, minutes=20), _random_payload(rng))
        for seq in range(10, 400, 3)
    ]
    return {
        "feed_polls": [
            _random_poll(rng, poll_id) for poll_id in rng.sample(range(1000), 90)
        ],
        "page_responses": [
            _random_response(rng, fetch_id) for fetch_id in rng.sample(range(1000), 80)
        ],
        "topic_messages": messages + rng.choices(messages, k=15) + messages[:1] * 40,
        "model_replies": [
            _random_reply(rng, seq + (rng.random() < 0.1), sent_at)
            for seq, sent_at, _ in messages
        ],
        "article_store": articles,
        "search_index": [_random_document(rng, f"d{i}", articles) for i in range(110)],
        "landing_files": [
            _random_landing_file(rng, file_name)
            for file_name in ["20240102_속보.json", *(f"{n}.json" for n in range(70))]
        ],
        "archive_records": [
            _random_archive_record(rng, f"{i}.json") for i in range(60, 160)
        ],
        "category_terms": [_random_lexicon_entry(rng) for _ in range(60)],
        "token_ranks": list(
            enumerate(
                [
                    b"aa",
                    b" a",
                    b"aaa",
                    *_byte_prefixes("증시금리"),
                    b"an",
                    b"Ban",
                    b"nk",
                    b"Bank",
                ]
            )
        ),
    }


def _random_timestamp(rng: random.Random, **step: int) -> datetime:
    return (
        NOON
        + timedelta(**step) * rng.randint(-20, 20)
        + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
    )


def _random_link(rng: random.Random) -> str:
    regular_url = f"https://a.example/{rng.randrange(40)}"
    edge_case_url = rng.choice(
        ["", "no-scheme", "HTTP://B.Example:80/x?y", "https://a.example/" + "x" * 183]
    )
    return rng.choices(
        ["https://a.example/live", regular_url, edge_case_url], [3, 6, 1]
    )[0]


def _random_text(rng: random.Random) -> str:
    n_words = rng.choices([0, 1, 12, 40, 5000, 5001], [2, 2, 12, 12, 1, 1])[0]
    return rng.choice(["", " "]) + "".join(
        rng.choice(SAMPLE_WORDS) + rng.choice(SPACES) for _ in range(n_words)
    )


def _random_vector(rng: random.Random) -> list:
    fixed_vector = rng.choice(
        [vector(), vector(1.0, 0.25), vector(2.0, 0.5), vector(-1.0, 0.0, 0.125)]
    )
    gaussian_vector = vector(*(rng.gauss(0, 1) for _ in range(4)))
    return rng.choices(
        [fixed_vector, gaussian_vector, rng.choice(INVALID_VECTORS)], [3, 6, 1]
    )[0]


def _random_keywords(rng: random.Random) -> list | None:
    return (
        None
        if rng.random() < 0.1
        else rng.choices(KEYWORDS, k=rng.choice([0, 1, 3, 5, 12]))
    )


def _random_poll(rng: random.Random, poll_id: int) -> tuple:
    def random_item() -> str:
        return item(
            title=rng.choice(
                [None, "", "속보", "속보", "\u3000속보 ", "a <b> & c " * 5]
            ),
            link=rng.choice(
                [
                    None,
                    _random_link(rng),
                    _random_link(rng),
                    f"\n {_random_link(rng)}\u00a0",
                ]
            ),
            description=rng.choice([None, "", "증시 금리 증시", "야구 Bank"]),
            dc_date=rng.choice([None, "", *VALID_DATES]),
            pubDate=rng.choice([None, "Tue, 02 Jan 2024"]),
            author=rng.choice([None, "", "kim"]),
            dc_creator=rng.choice([None, "lee"]),
        )

    feed = rss(*(random_item() for _ in range(rng.choice([0, 1, 3, 6]))))
    malformed_feed = rng.choice(
        [
            None,
            "",
            feed[:-9],
            feed + "junk",
            feed.replace("rss", "feed"),
            "<html><hr></html>",
        ]
    )
    feed_url = rng.choices(["busy", "quiet", "rare"], [6, 3, 1])[0]
    return (
        poll_id,
        feed_url,
        _random_timestamp(rng, minutes=1),
        malformed_feed if rng.random() < 0.3 else feed,
    )


def _random_response(rng: random.Random, fetch_id: int) -> tuple:
    texts = [
        "",
        "&nbsp;",
        " 증시 <b>금리</b>야구 ",
        "c &amp;lt; d<!-- </p> -->&#x1F327;",
        "투표<br>투표",
    ]
    html = rng.choice(
        [
            None,
            "<p>other</p>",
            *(page(*rng.choices(texts, k=count)) for count in (1, 1, 2, 3)),
        ]
    )
    return (
        fetch_id,
        _random_link(rng),
        _random_timestamp(rng, seconds=0),
        rng.choice([None, 200, 200, 204, 399, 400, 503]),
        html,
    )


def _random_payload(rng: random.Random) -> str | None:
    fields = {
        "title": rng.choice(TITLES),
        "link": _random_link(rng),
        "published": rng.choice(VALID_DATES + INVALID_DATES),
        "author": rng.choice([None, "", " ", "kim", "kim", "w" * 255, "w" * 256]),
        "content": rng.choice([None, _random_text(rng), _random_text(rng)]),
    }
    corrupted_fields = fields | {
        rng.choice([*fields, "summary", "Title"]): rng.choice([None, 1, True, [], {}])
    }
    return rng.choices(
        [
            payload(**fields),
            payload(**corrupted_fields),
            rng.choice([None, *INVALID_PAYLOADS]),
        ],
        [7, 2, 1],
    )[0]


def _random_reply(rng: random.Random, seq: int, sent_at: datetime) -> tuple:
    delay = timedelta(
        seconds=rng.choice([-60.000001, -60, 0, 5, 300, 300.000001, 7200])
    )
    category = rng.choice(
        [
            None,
            "",
            "경제",
            "경제.",
            " '정치'\n",
            '답 카테고리: "스포츠" 카테고리: 경제',
            "미분류",
        ]
    )
    keywords = rng.choice(
        [None, "", " a, b,, ", "a, b, c, d, e", "a,b,\u3000,d,e", "a，b"]
    )
    return (
        seq,
        sent_at + delay,
        category,
        keywords,
        None if rng.random() < 0.05 else _random_vector(rng),
    )


def _random_article(rng: random.Random, id: int) -> dict:
    return article(
        id,
        title=rng.choice(TITLES[:2]),
        writer=rng.choice(["kim", "kim", " kim", "Kim", "", "\u3000", "Unknown"]),
        write_date=_random_timestamp(rng, hours=8),
        category=rng.choice(["경제", "경제", "스포츠", "IT_과학", "미분류"]),
        content=rng.choice([_random_text(rng), _random_text(rng), "요약"]),
        keywords=_random_keywords(rng),
        embedding=_random_vector(rng),
    )


def _random_document(rng: random.Random, index_id: str, articles: list[dict]) -> dict:
    stored_article = rng.choice([articles[0], *rng.sample(articles, 3)])
    field_overrides = [
        {},
        {},
        {
            "write_date": (
                stored_article["write_date"] - timedelta(hours=9)
            ).isoformat()
            + "Z"
        },
        {"write_date": rng.choice(INVALID_DATES)},
        {"title": None, "content": None},
        {
            "keywords": rng.choice(
                [None, [], [*(stored_article["keywords"] or []), None]]
            )
        },
        {"embedding": _random_vector(rng), "url": _random_link(rng)},
    ]
    corrupted_fields = rng.choices(
        [{}, {"id": None}, {"id": 9000 + rng.randrange(3)}, {"doc": None}], [8, 1, 1, 1]
    )[0]
    return (
        document(index_id, stored_article, **rng.choice(field_overrides))
        | corrupted_fields
    )


def _random_record(rng: random.Random) -> dict:
    keywords = json.dumps(_random_keywords(rng), ensure_ascii=rng.random() < 0.5)
    return record(
        title=rng.choice([None, *TITLES]),
        write_date=rng.choice([None, *VALID_DATES * 3, *INVALID_DATES]),
        category=rng.choices(["경제", "c" * 51, None], [18, 1, 1])[0],
        content='line\r\n"two"\u2028\\',
        link=rng.choices([_random_link(rng), None], [9, 1])[0],
        keywords=rng.choices(
            [keywords, rng.choice([None, "", "a, b", '["cut', '["a"] x', "{}"])], [8, 2]
        )[0],
        embedding=rng.choices(
            [json.dumps(vector(0.5, 1)), rng.choice([None, "[]", "[1,", "[null]"])],
            [8, 2],
        )[0],
    )


def _random_landing_file(rng: random.Random, file_name: str) -> tuple:
    file_name, landed_at, body = landing_file(
        file_name, _random_timestamp(rng, hours=1), **_random_record(rng)
    )
    malformed_body = rng.choice(
        [*INVALID_PAYLOADS, body[:-1], body[:-9] + "\n}", body * 2, f"[{body}]"]
    )
    return file_name, landed_at, rng.choices([body, malformed_body], [8, 2])[0]


def _random_archive_record(rng: random.Random, file_name: str) -> dict:
    archived_at = datetime(2024, 1, rng.randint(2, 4), 1)
    landed_at = _random_timestamp(rng, hours=3) + timedelta(hours=1)
    return {
        "file_name": file_name,
        "landed_at": landed_at,
        "archived_at": archived_at,
        **_random_record(rng),
    }


def _random_lexicon_entry(rng: random.Random) -> tuple:
    term = rng.choice([None, "증시", " 증시", "금리", "야구", "bank", "Bank"])
    return (
        term,
        rng.choice([None, "경제", "스포츠", "IT_과학", "미분류"]),
        rng.choice([None, -3, 0, 1, 1, 2]),
    )


def _byte_prefixes(text: str) -> list[bytes]:
    return [character.encode()[:2] for character in text] + [
        character.encode() for character in text[:2]
    ]
