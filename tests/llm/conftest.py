"""Small corpus fixtures for the operator tests. All texts and vectors are synthetic."""

import base64
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from curbline.llm import queries
from curbline.llm.runtime import Workspace, vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, SPLIT_PATTERN, make_documents


@pytest.fixture
def work():
    with Workspace() as workspace:
        yield workspace


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ranks_path():
    return vocabulary_path(queries.RANKS_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a reference encoder that tokenizes a full text with ``tokenizers`` and appends the end-of-text ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def tiktoken_ids(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
