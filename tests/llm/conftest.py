import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgersift.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession, tokenizer_file: Path) -> Vocabulary:
    return Vocabulary.from_file(spark, str(tokenizer_file), end_id=2)
