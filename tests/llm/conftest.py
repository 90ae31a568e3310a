import os

import pytest
from hypothesis import settings

# Disable deadlines: Spark tasks from other tests may occupy the cores, making timings unreliable.
settings.register_profile("no_deadline", deadline=None)
settings.load_profile("no_deadline")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
