import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import sample_folder


@pytest.fixture(scope="session", params=["odd rows", "sample"])
def corpus(request, spark, tmp_path_factory):
    """Return a data folder and its documents as (doc_id, text, source) tuples."""
    if request.param == "sample":
        folder = sample_folder("sf0.001")
        table = pq.read_table(
            f"{folder}/documents.parquet", columns=["doc_id", "text", "source"]
        )
        return folder, [tuple(row.values()) for row in table.to_pylist()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = generate_edge_case_rows()
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return folder, rows
