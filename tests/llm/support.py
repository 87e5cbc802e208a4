"""Small test corpora. All texts are synthetic and built from invented words."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.corpus import CORPUS_TABLES

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wa zü ch on el".split()
# Column names that the operators use internally and that may collide with a caller's columns.
_CLASHING_NAMES = (
    "count row key seeds spans start end digest set_id class_id n_links n_words kept stratum score findings n_tokens "
    "epoch block weight quota order tie copy item_id toxic draw bytes salt position slice state fault segments"
).split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate random text with twelve words per line, in which word trigrams are unlikely to repeat."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).rstrip()


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None] | dict,
    lang: str = "en",
    source: str = "web",
):
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [(doc_id, text, lang, source, len(text or "")) for doc_id, text in pairs]
    return spark.createDataFrame(rows, CORPUS_TABLES["documents"])


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(70, "lowest"),
    -3: None,
    0: "",
    1: " \t\n\x0b\x0c\r ",
    2: "one",
    3: "x" * 3000,
    4: "ha " * 400,
    5: "\x00a\x00 \u00a0b\u3000c 🌧 İ ß e\u0301 <|endoftext|> it's #1. 가나다,\r\n" * 9,
    6: generate_text(60_000, "long"),
    7: generate_text(70, "lowest"),
    2**63 - 1: "  " + generate_text(70, "lowest").replace(" ", "\t ") + "\n\n",
}


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build documents from ``EDGE_CASE_TEXTS``, adding a duplicate row, a duplicate ID, nulls and colliding columns."""
    extra_rows = [
        (7, EDGE_CASE_TEXTS[7], "en", "web", 0),
        (2, "other", None, None, None),
        (None, EDGE_CASE_TEXTS[7], None, "web", 1),
    ]
    extra_df = spark.createDataFrame(
        [*extra_rows, (None,) * 5], CORPUS_TABLES["documents"]
    )
    return with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS).union(extra_df)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "a.map": F.create_map(F.lit(1), F.lit(2)),
            **dict.fromkeys(_CLASHING_NAMES, F.lit("x")),
        }
    )


def run_corpus_sql(data_dir: Path | str, sql: str) -> list[tuple]:
    path = Path(data_dir, "documents.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
        return connection.sql(sql).fetchall()
