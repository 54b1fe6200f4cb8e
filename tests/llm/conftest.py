import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
