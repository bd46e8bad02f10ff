from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from paxledger.llm.tokenizer import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def library(tokenizer_dir: str) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/{DEFAULT_VOCABULARY}")


@pytest.fixture(scope="session", params=[DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def tokenizer_path(tokenizer_dir: str, request: pytest.FixtureRequest) -> str:
    """Parametrize over a tokenizer that drops whitespace and one that preserves it."""
    return f"{tokenizer_dir}/{request.param}"


@pytest.fixture(autouse=True)
def plans_as_on_large_data(set_conf) -> None:
    """Force multiple partitions with multiple Arrow batches each, and disable auto-broadcast."""
    set_conf("spark.sql.shuffle.partitions", 3)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
