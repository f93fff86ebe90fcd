import pytest

from tests.support import assert_matches_sql, get_data_dir
from workhorizon.llm import queries, sql

REFERENCE_SQL = {
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.text_without_boilerplate: sql.TEXT_WITHOUT_BOILERPLATE,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.language_collocations: sql.LANGUAGE_COLLOCATIONS,
    queries.filter_interactions: sql.FILTER_INTERACTIONS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    folder = get_data_dir("sf0.001")
    assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder)
