import pyarrow.parquet as pq
import pytest

from tests.support import to_arrow
from windrow.llm.tables import SCHEMAS


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def texts(tables) -> dict[int, str | None]:
    documents = pq.read_table(f"{tables}/documents.parquet").to_pylist()
    return {document["doc_id"]: document["text"] for document in documents}


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a factory that writes tables to a temp directory. Unspecified tables are empty."""

    def write_tables(**rows_by_table: list[tuple]) -> str:
        for name, schema in SCHEMAS.items():
            pq.write_table(
                to_arrow(rows_by_table.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables
