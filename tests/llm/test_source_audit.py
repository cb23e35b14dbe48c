import duckdb
import numpy as np
import pytest

from tests.oracle import assert_same
from voltlens.llm import exact_dedup, source_audit

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def compare(found, rows):
    con = duckdb.connect()
    con.register("documents", rows)
    assert_same(found.select(*COLUMNS), f"SELECT {', '.join(COLUMNS)} FROM ({source_audit.SOURCE_DIVERGENCE_SQL})", con)


def test_odd_texts_match_reference_sql(spark, monkeypatch):
    """Made-up texts with other characters, NULLs, a language without common terms, and a long text."""
    rng = np.random.default_rng(5)
    letters = ["a", "B", "é", "ß", "ab", "İ", "中文", "_", "1", " ", "\n", "'", "x\x7fy"]
    texts = ["".join(rng.choice(letters, rng.integers(0, 60))) for _ in range(300)]
    rows = [(t, ["en", "de", None][i % 3], ["s1", "s2", "S3", "", None][i % 5], 1, "t") for i, t in enumerate(texts)]
    rows += [("word " * 30_000, "en", "s1", 1, "t"), (None, "xx", "s1", 1, "t"), ("only one", "xx", "s2", 1, "t")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n int, term string").repartition(4)
    for name in ("SPLIT_TOGETHER", "SHARD_COUNTS", "BLOCK_CELLS", "HELD_COUNTS"):
        compare(source_audit.audit_sources(docs), docs.toPandas())
        monkeypatch.setattr(source_audit, name, 50)  # many small steps give the same result


def test_documents_match_reference_sql(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = duckdb.sql(f"SELECT * FROM '{path}/documents.parquet'").arrow()
    compare(source_audit.source_divergence(spark, path), rows)


def test_exact_copies_match_reference_sql(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/sf0.001/documents.parquet'")
    assert_same(exact_dedup.exact_copies(spark, f"{data_root}/sf0.001"), exact_dedup.EXACT_COPIES_SQL, con)


def test_empty_table(no_docs):
    assert source_audit.audit_sources(no_docs.withColumnRenamed("row", "source")).collect() == []


@pytest.mark.parametrize("count, total", [(0, 0), (5, 7), (3 * 10**14, 8 * 10**15)])
def test_probabilities_are_exact(count, total):
    got = source_audit.billionths(np.array([count]), np.array([total]), 3)
    assert got[0] == 1 + 10**9 * (count + 1) // (total + 3)
