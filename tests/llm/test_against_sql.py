"""Test the corpus queries against their reference SQL on sample and edge-case data."""

from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from walletscore.llm import queries, queries_sql

URLS = [
    *(None, "", "example.org/es/", "://", "http://org", "http://org/", "x://.org/"),
    *(
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/en/1",
        "http://example.org/en/2",
    ),
    *(
        "http://notexample.org/es/",
        "http://example.org:80/es/",
        "http://example.org./es/",
    ),
    *(
        "http://a.com?/de/",
        "http://a.com/DE/",
        "http://É.com/de/#x",
        "http://a\n.com/de/\n",
    ),
    "http://a.com/fr/?u=http://example.org/es/",
]
VECTORS = [
    [1.0, 0.5],
    None,
    [nan, 1.0],
    [None, 1.0],
    [inf, 0.0],
    [0.0, 0.0],
    [-0.001, 300.0],
]
SOURCES = ["b", None, "B", "", "é", "\U0001f600", "\uffff"]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    texts = [
        None,
        "",
        " \t\n",
        "a\x0bb\u00a0c",
        "word " * 500,
        "x y z",
        "one",
        "two words",
    ]
    tables = {
        "pages": {"page_id": range(len(URLS)), "url": URLS},
        "embeddings": {"vec_id": range(-50, 300, 25), "embedding": VECTORS * 2},
        "documents": {"doc_id": range(8), "text": texts, "source": [*SOURCES, "c"]},
    }
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["book", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.source_mix, queries_sql.SOURCE_TARGETS_SQL, id="mix"),
        pytest.param(
            queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS_SQL, id="search"
        ),
        pytest.param(queries.url_verdicts, queries_sql.URL_VERDICTS_SQL, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(sql, data_dir)
    assert_same_rows(
        query(spark, data_dir).select(expected.column_names).toArrow(), expected
    )
