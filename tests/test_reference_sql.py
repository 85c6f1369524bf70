"""Each query that has reference SQL returns the same rows as DuckDB on the test tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from topicgraph.plans import catalog

SQL_DIR = Path(catalog.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    df = getattr(catalog, name)(spark, folder)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    con = duckdb.connect()
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute((SQL_DIR / f"{name}.sql").read_text())
    assert [d[0] for d in res.description] == df.columns
    want = Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    assert got == want
