from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from wardhouse.llm.tokenizing import Vocabulary


@pytest.fixture
def cramped(spark):
    """Return a session with tiny Arrow batches and automatic broadcast joins disabled, to simulate very large groups."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that passes the whole text directly to the tokenizer library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
