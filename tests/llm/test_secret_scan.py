"""Tests for secret scanning. All credentials are fake, either handwritten or generated by a seeded RNG."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsflow.llm import queries
from newsflow.llm.corpus import read_corpus
from newsflow.llm.secret_scan import find_secrets, max_window_entropy
from tests.llm.support import make_documents_df, make_edge_case_documents_df
from tests.support.compare import assert_same_rows

SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_findings(text: str | None) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def collect_findings(spark, texts: list[str], **scan_options) -> list[list[tuple]]:
    rows = find_secrets(make_documents_df(spark, texts), **scan_options).collect()
    return [list(map(tuple, row.findings)) for row in sorted(rows)]


def test_query_matches_regex_reference(spark, corpus_dir):
    def summarize_findings(findings: list[tuple]) -> tuple:
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = Counter(finding[0] for finding in findings)
        return (
            *(counts[kind] for kind in SECRET_PATTERNS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    expected = [
        (row.doc_id, *summarize_findings(reference_findings(row.text)))
        for row in read_corpus(spark, corpus_dir).collect()
    ]
    assert_same_rows(queries.secret_spans(spark, corpus_dir).drop("spans"), expected)


def test_rules_report_code_point_spans_on_fuzzed_text(spark):
    fragments = [
        "token",
        "API_KEY",
        "paſswd",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "🌧",
        "AKIA",
        "Q7" * 5,
        "0f" * 7,
        "abc",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += ["token: token :abcdefg", "é token=abcdef " * 900]
    assert collect_findings(spark, texts, classes=()) == list(
        map(reference_findings, texts)
    )


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark):
    cases = {
        '🌧 Api_Key": "abcdef"': [("assign", 2, 19)],
        "password = abcde": [],
        "token=" + "a" * 24: [("assign", 0, 30), ("hex", 6, 30)],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window: str) -> float:
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits + "+/_-"
    texts = [
        "".join(rng.choices(alphabet[-size:], k=rng.randint(20, 70)))
        for size in range(1, 67)
    ]
    entropy_df = make_documents_df(spark, texts).select(
        "text", max_window_entropy(F.col("text"), 20)
    )
    expected = {
        text: max(entropy(text[i : i + 20]) for i in range(len(text) - 19))
        for text in texts
    }
    assert dict(entropy_df.collect()) == pytest.approx(expected, abs=1e-9)


def test_thresholds_are_per_character_class_and_allow_list_only_suppresses_entropy_findings(
    spark,
):
    base64_secret = "q8ZtW3nLp0Xc7VbK2mYd"
    uuid = "3F2a9C1e-7B4d-48E6-a5D0-c93b7E1f6A28"
    cases = {
        f"key {base64_secret}.": [("entropy_base64", 4, 24)],
        "z" * 40 + base64_secret + "z" * 40: [("entropy_base64", 0, 100)],
        "9F3A07C1E5B8D2469F3A": [("entropy_hex", 0, 20)],
        "k3j9x7q2m5v8z1w4r6t0": [("entropy_base36", 0, 20)],
        "k3j9x7q2m5k3j9x7q2m5": [],
        "uncopyrightableswordfish InternationalBusinessMachines 90817263540918273645": [],
        f"{uuid} sha256-{base64_secret} EXAMPLE{base64_secret}": [],
        f"token=EXAMPLE{base64_secret}": [("assign", 0, 33)],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())
    assert collect_findings(spark, [uuid], allow_list=()) == [
        [("entropy_base64", 0, 36)]
    ]


def test_all_edge_case_rows_are_scanned_in_jvm_without_shuffle(spark, capsys):
    findings_df = find_secrets(make_edge_case_documents_df(spark))
    assert_same_rows(
        findings_df,
        [(row.doc_id, []) for row in make_edge_case_documents_df(spark).collect()],
    )
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
    findings_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
