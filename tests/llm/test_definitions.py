"""Compare the corpus queries with their DuckDB reference SQL on full tables."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtally.llm import definitions, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import read_rows

STATEMENTS = {
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.near_duplicates: definitions.NEAR_DUPLICATES_SQL,
    queries.url_verdicts: definitions.URL_VERDICTS_SQL,
    queries.host_quality: definitions.QUALITY_MEASURES_SQL,
    queries.language_model_scores: definitions.WORD_FREQUENCY_SCORES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, query):
    held_out_ids = [
        doc_id
        for (doc_id,) in read_rows(sample_dir, "documents", "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 5 == queries.LANGUAGE_MODEL_HELD_OUT_FOLD
    ]
    with duckdb.connect() as connection:
        connection.register("held_out_documents", pa.table({"doc_id": held_out_ids}))
        for table_name in ("documents", "pages"):
            connection.register(
                table_name, pq.read_table(f"{sample_dir}/{table_name}.parquet")
            )
        expected = connection.sql(STATEMENTS[query]).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert_same_rows(
        result_df.select(result_df.columns[: expected.num_columns]), expected
    )
