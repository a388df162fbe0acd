import pytest

from shelfwatch.llm.byte_bpe import load_vocabulary
from shelfwatch.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(VOCABULARY_FILE)
