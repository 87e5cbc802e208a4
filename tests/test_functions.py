"""Edge-case tests for the column expressions. The malformed inputs are synthetic."""

import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsflow.functions import (
    html_text,
    json_text,
    names,
    replies,
    text,
    times,
    vectors,
)
from newsflow.functions.rss import FEED_FORMATS, parse_feed, parse_rss_entries
from tests.support import plain
from tests.support.builders import item, page, rss


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return (
        df.select(expression(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_expression_results(
    spark, expression, cases: dict, data_type="string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "a가🌧\u200b", max_size=12), min_size=50, max_size=50
    )
)
def test_strip_and_word_count_match_python(spark, values):
    actual = evaluate(
        spark, lambda value: F.struct(text.strip(value), text.word_count(value)), values
    )
    assert [tuple(pair.values()) for pair in actual] == [
        (value.strip(), len(value.split())) for value in values
    ]


def test_model_input_truncates_only_above_word_limit(spark):
    cases = {
        None: None,
        "": "",
        "  ": "  ",
        " one\u3000two  ": " one\u3000two  ",
        " one \n two three": " one \n two",
    }
    assert_expression_results(
        spark, lambda value: text.model_input(value, limit=2), cases
    )


def test_model_input_truncates_long_text_without_stack_overflow(spark):
    assert evaluate(spark, text.model_input, ["가 " * 500_000]) == [
        ("가 " * 5000).strip()
    ]


def test_terms_require_at_least_two_consecutive_letters(spark):
    counts = [{"term": "école", "occurrences": 2}, {"term": "증시", "occurrences": 1}]
    assert_expression_results(
        spark,
        lambda value: text.term_counts(text.terms(value)),
        {"a ÉCOLE_école 3증시 x1y": counts, "": []},
    )


def test_parse_iso_time(spark):
    cases = {
        "2025-02-09T15:30:00+00:00": datetime(2025, 2, 10, 0, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:00:00.5-00:30": datetime(2024, 1, 1, 9, 30, 0, 500_000),
        "1988-07-01T00:00Z": datetime(1988, 7, 1, 9),
    }
    invalid = [
        None,
        "",
        "2025",
        "2025-2-3",
        "2023-02-29",
        "0000-01-01",
        "２０２４-01-01",
        "2024-01-01T23:59:60",
    ]
    invalid += [
        "2024-01-01T12",
        "2024-01-01+09:00",
        "2024-01-01T00:00:00.1234567",
        "Mon, 10 Feb 2025 00:30:00 +0900",
    ]
    assert_expression_results(
        spark, times.parse_iso_time, cases | dict.fromkeys(invalid)
    )


def test_iso_formatting_and_event_time_round_trip_preserve_timestamps(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    new_york_dst_overlap = datetime(2023, 11, 5, 1, 30, 0, 120)
    timestamps = [
        new_york_dst_gap,
        new_york_dst_overlap,
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    assert_expression_results(
        spark,
        times.format_iso_time,
        {ts: ts.isoformat() for ts in timestamps},
        "timestamp_ntz",
    )
    actual = evaluate(
        spark,
        lambda ts: times.from_event_time(times.to_event_time(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert actual == timestamps


def test_parse_keywords_accepts_only_valid_json_arrays(spark):
    invalid = [
        None,
        "",
        "null",
        "x",
        '["a"',
        '["a"] x',
        '["a"],["b"]',
        '["a",]',
        "['a']",
        '"a"',
        "{}",
    ]
    invalid += [
        '["a"],"x":1',
        '["a"],"x":["b"]',
        '["a"],"value":["b"]',
        '["a"],"complete":true}',
        '["a"]}}',
    ]
    assert not any(map(plain.parse_json_array, invalid))
    assert_expression_results(
        spark,
        json_text.parse_keywords,
        {' ["\\uac00", null] ': ["가", None], "[]": []} | dict.fromkeys(invalid),
    )


def test_parse_json_strict_rejects_malformed_objects(spark):
    cases = {
        '{"a": "x"}': {"a": "x"},
        '{"a": "x\n}': None,
        '{"a": "x"}}': None,
        '{"a": "x"},"x":{}': None,
    }
    assert_expression_results(
        spark,
        lambda value: json_text.parse_json_strict(value, "struct<a string>"),
        cases,
    )


def test_parse_reply_label(spark):
    cases = {
        '카테고리: "경제"': "경제",
        "'정치'": "정치",
        "카테고리: 건강 카테고리: 경제": "건강",
        "경제.": None,
        None: None,
    }
    assert_expression_results(spark, replies.parse_reply_label, cases)


def test_reply_keywords_preserve_whitespace_unless_trimmed(spark):
    assert_expression_results(
        spark, replies.parse_reply_keywords, {" a, b,, ": ["a", " b", "", ""], "": [""]}
    )
    assert_expression_results(
        spark,
        lambda value: replies.parse_reply_keywords(value, trim=True),
        {" a, b": ["a", "b"]},
    )


def test_landing_file_name_truncates_title_before_sanitizing(spark):
    day = times.time_literal(datetime(2025, 2, 10))
    cases = {
        "[속보] AI, 3.5% 상승": "20250210_속보_AI_35_상승.json",
        "🌧" * 49 + "ab": "20250210_a.json",
        "": "20250210_.json",
    }
    assert_expression_results(
        spark, lambda title: names.landing_file_name(title, day), cases
    )


def test_is_valid_vector(spark):
    candidates = [
        [0.0, 1.0],
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    actual = evaluate(
        spark,
        lambda vector: vectors.is_valid_vector(vector, 2),
        candidates,
        "array<float>",
    )
    assert actual == [True] + [False] * 7


def test_rss_parsing_matches_strict_xml_parser(spark):
    valid_xml = rss(item(title="a"))
    documents = [
        rss(
            "<item/>",
            "<item><title/><link a='1'> x </link></item>",
            "<image><item><title>no</title></item></image>",
        ),
        rss(
            "<item><title>a <![CDATA[<b>&amp;]]> &amp;<!-- c --> &#x1F327;</title></item>"
        ),
        rss("<item><dc:date/><pubDate>p</pubDate></item>"),
        "<!-- c --><!DOCTYPE rss><rss><channel><item><title>null</title></item></channel><channel/></rss><!-- c -->",
        valid_xml.replace(
            "?>", " encoding='EUC-KR'?><?xml-stylesheet href='feed.xsl'?>"
        ),
        *(rss(), "<rss></rss>", "<rss/>", "<rss><channel/></rss>"),
        *(
            valid_xml + "junk",
            valid_xml + "<x/>",
            valid_xml + "<rss></rss>",
            valid_xml[:-8],
            " " + valid_xml,
            f"<x>{valid_xml[22:]}</x>",
        ),
        *(
            rss(item(title="a"), "<item><title>&nbsp;</title></item>"),
            valid_xml.replace("version", "?"),
            "",
            None,
        ),
    ]
    assert evaluate(spark, parse_rss_entries, documents) == [
        plain.entries(document) for document in documents
    ]


def test_element_names_are_case_sensitive(spark):
    documents = [
        rss(
            "<ITEM><title>no</title></ITEM>",
            "<item><pubdate>no</pubdate><DC:date xmlns:DC='x'>no</DC:date></item>",
        ),
        rss("<item><title>real</title><Title>other</Title><LINK/></item>"),
        rss(
            "<item><description><![CDATA[<TITLE>as it stands</TITLE>]]><!-- <Link> --></description></item>"
        ),
        rss(item(title="a")).replace("channel>", "Channel>"),
        rss("<item><Title>unbalanced</title></item>"),
    ]
    assert evaluate(spark, parse_rss_entries, documents) == [
        plain.entries(document) for document in documents
    ]


def test_resolves_internal_but_not_external_entities(spark, tmp_path):
    def build_feed(declarations: str, title: str) -> str:
        return f"<!DOCTYPE rss [{declarations}]><rss><channel><item><title>{title}</title></item></channel></rss>"

    (tmp_path / "outside.txt").write_text("outside")
    billion_laughs = "<!ENTITY e0 'ha'>" + "".join(
        f"<!ENTITY e{n + 1} '{f'&e{n};' * 50}'>" for n in range(7)
    )
    documents = [
        build_feed('<!ENTITY who "기자 ]> $1">', "&who; &amp;who; <![CDATA[&who;]]>"),
        build_feed(
            "<!ENTITY a '&b;&#38;#60;'><!-- <!ENTITY b 'no'> --><!ENTITY b '&#x41;'><!ENTITY b 'no'>",
            "&a;",
        ),
        build_feed("<!ENTITY unused SYSTEM 'nowhere'>", "plain"),
        build_feed(
            f"<!ENTITY file SYSTEM '{(tmp_path / 'outside.txt').as_uri()}'>", "&file;"
        ),
        build_feed("<!ENTITY loop '&loop;'>", "&loop;"),
        build_feed(billion_laughs, "&e7;"),
    ]
    actual = evaluate(spark, parse_rss_entries, documents)
    assert actual == [plain.entries(document) for document in documents]
    assert [entries and entries[0]["title"] for entries in actual[1:]] == [
        "A<",
        "plain",
        None,
        None,
        None,
    ]


def test_atom_and_rss1_parsing_is_opt_in(spark):
    links = '<link rel="self" href="feed"/><link href="a?x=1&amp;y=2"/><link rel="alternate" href="later"/>'
    atom = f'<feed><title>no</title><entry><title type="text">t</title>{links}<summary/><updated>d</updated>'
    documents = [
        atom + "<author><name>w</name></author></entry></feed>",
        "<rdf:RDF><channel><item><title>no</title></item></channel><item rdf:about='a'><title>t</title>"
        "<link>a?x=1&amp;y=2</link><description/><dc:date>d</dc:date><dc:creator>w</dc:creator></item></rdf:RDF>",
    ]
    entries = [
        {
            "title": "t",
            "link": "a?x=1&y=2",
            "summary": "",
            "published": "d",
            "author": "w",
        }
    ]
    actual = evaluate(
        spark, lambda value: parse_feed(value, list(FEED_FORMATS)), documents
    )
    assert actual == [{"format": name, "entries": entries} for name in ("atom", "rss1")]
    assert evaluate(spark, parse_feed, documents) == [None, None]


def test_page_body_extraction_matches_html_parser(spark):
    css_class = '"content_text text-l"'
    pages = [
        page(
            " a <b>b</b> ",
            "",
            "c &amp;amp; d&nbsp;",
            "1 < 2 > 0",
            "<a title='x>y'>link</a>&#8217;&copy",
        ),
        f"<P\nid=x title='a > b' CLASS = {css_class} hidden>yes</P >",
        f"<p data-class={css_class}>no</p><pre class={css_class}>no</pre>",
        f"<p title=' class={css_class}'>no</p><p class='text-l content_text'>no</p><p class='CONTENT_TEXT TEXT-L'>no</p>",
        f"<!-- {page('no')} --><script>x = '{page('no')}'</script><STYLE>{page('no')}</STYLE>{page('yes')}",
        f"<p class={css_class}>unclosed<p class={css_class}>next</p>",
        '<a title="<!--">x</a>' + page("real"),
        '<input value="<script>">' + page("real"),
        f"<meta content='<p class={css_class}>ghost</p>'>",
        page(
            'a<img alt="x <p> y">b',
            "&am<b></b>p;",
            "&amp<!-- </p> -->;",
            "<![if x]>c<?y?>",
        ),
        None,
    ]
    assert evaluate(spark, html_text.extract_page_body, pages) == [
        "\n\n".join(plain.paragraphs(html)) for html in pages
    ]


def test_extracts_large_paragraph_without_stack_overflow(spark):
    assert evaluate(
        spark, html_text.extract_page_body, [page("<b>x</b>" * 200_000)]
    ) == ["x" * 200_000]
