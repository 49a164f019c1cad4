import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, stored


@pytest.fixture(scope="session")
def corpus_dir(medium_dir, tmp_path_factory):
    """Return a directory containing the medium corpus plus edge-case texts with negative ids."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = [
        {"doc_id": -index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist(
            edge_case_rows + stored(medium_dir, "documents"), DOCUMENT_SCHEMA
        ),
        output_dir / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{medium_dir}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def texts(corpus_dir):
    return {row["doc_id"]: row["text"] for row in stored(corpus_dir, "documents")}
