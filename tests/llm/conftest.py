import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents
from tests.support import make_arrow_table, records


def _write_corpus(output_dir, rows) -> str:
    table = make_arrow_table(
        DOCUMENTS_SCHEMA, [(i, t, None, "web", t and len(t) or None) for i, t in rows]
    )
    pq.write_table(table, output_dir / "documents.parquet", row_group_size=20)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def corpus_dir(request, spark, data_dir, tmp_path_factory):
    """Data directory with a sample, edge-case or empty documents table."""
    if request.param == "sample":
        return data_dir
    rows = make_edge_case_documents() if request.param == "awkward" else []
    return _write_corpus(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """The `(doc_id, text)` rows in `corpus_dir`."""
    return [(row["doc_id"], row["text"]) for row in records(corpus_dir, "documents")]
