import os

import pytest
from tokenizers import Tokenizer

from hexdemand.llm.tables import TOKENIZER_FILE, read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture
def small_batches(spark):
    """Create a session that limits Arrow batches to ten rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    return session


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
