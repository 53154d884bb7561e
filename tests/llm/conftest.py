from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strongroom.llm.tables import BROADCAST_ROWS_CONF
from tests.support import settings


@pytest.fixture(scope="session")
def corpus(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def texts(corpus: Path) -> dict[int, str]:
    """Return the corpus texts keyed by document id."""
    documents = pq.read_table(corpus / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in documents}


@pytest.fixture(scope="session")
def labels(corpus: Path) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(corpus / "labels.parquet").to_pylist()
    }


@pytest.fixture
def no_broadcasts(as_if_large: None) -> Iterator[None]:
    """Force the join strategies used for tables too large to broadcast."""
    with settings({BROADCAST_ROWS_CONF: "-1"}):
        yield
