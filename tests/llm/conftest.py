"""Shared fixture that loads the public vocabulary for the tokeniser tests."""

import os

import pytest

from shelfcast.llm.queries import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the rank files")
    return load_vocabulary()
