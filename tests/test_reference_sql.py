"""Each job against its reference SQL (DuckDB over the same raw tables)."""

from __future__ import annotations

import pytest

from onair import jobs
from tests.conftest import duck, folder, reference_sql, same_rows

FOLDERS = ["sf0.01", "odd"]


def reference_names() -> list[str]:
    from tests.conftest import SQL_ROOT
    return sorted(p.stem for p in SQL_ROOT.rglob("*.sql"))


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, name, where):
    path = folder(where)
    df = getattr(jobs, name)(spark, path)
    same_rows(df, duck(path), reference_sql(name))
