"""Fixtures for the corpus tests."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import settings as hypothesis_settings

from surgecast.llm.inputs import get_tokenizer_path
from surgecast.llm.queries import TOKENIZER
from tests.llm.corpora import EDGE_CASE_TEXTS

hypothesis_settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None, max_examples=300
)
hypothesis_settings.load_profile("repeatable")

_FIRST_EDGE_CASE_ID = 10**12


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Return a folder containing the smallest sample corpus with edge-case texts added as documents and pages."""
    folder = tmp_path_factory.mktemp("corpus")
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, _FIRST_EDGE_CASE_ID))
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "pages": [{"page_id": page_id, "html": text} for page_id, text in edge_cases],
        "labels": [{"doc_id": _FIRST_EDGE_CASE_ID}, {"doc_id": -1, "quality": 0}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return the corpus texts keyed by document id, with nulls replaced by empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def corpus_duck(corpus_dir):
    """Yield a DuckDB connection with views over the documents and pages in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        yield connection


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a whole text to reference token ids with the tokenizers library."""
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
