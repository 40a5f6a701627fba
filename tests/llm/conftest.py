import os

import pytest
from tokenizers import Tokenizer

from flawmap.distributed.checkpoints import materialize_and_count
from flawmap.llm.neighbourhoods import Neighbourhoods
from flawmap.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    TOKENIZER_FOLDER_VARIABLE,
    SharedTokenizer,
)


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return SharedTokenizer.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes one text to token IDs with the reference tokenizer."""
    reference = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER)
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def sent_texts(monkeypatch):
    """Record the number of texts shuffled for each exact neighbourhood comparison."""
    counts = []
    original_compare = Neighbourhoods._compare

    def compare_spy(self, cells, spanning):
        cells, count = materialize_and_count(cells)
        counts.append(count)
        return original_compare(self, cells, spanning)

    monkeypatch.setattr(Neighbourhoods, "_compare", compare_spy)
    return counts
