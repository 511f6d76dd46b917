import os

import pytest

from tests.conftest import data_dir


@pytest.fixture
def small():
    """Folder of the small tables."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
