import os
from pathlib import Path

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="session", params=["sample", "odd"])
def corpus_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    tmp_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        str(tmp_dir / "documents.parquet")
    )
    return str(tmp_dir)


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to run the tests that need vocabulary files.")
    return Path(os.environ["TOKENIZER_DIR"])
