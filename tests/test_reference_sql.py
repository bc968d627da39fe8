"""Every history and report query against its DuckDB reference SQL, on the small scale
factor and on the odd copy of the tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from leaselens.plans import curation
from leaselens.plans.reference_sql import HISTORY_REFERENCE_SQL

from compare import assert_same
from conftest import duckdb_over, sf_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = sf_dir(request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", sorted(HISTORY_REFERENCE_SQL))
def test_query_matches_reference(spark, folder, name):
    path, con = folder
    df = getattr(curation, f"{name}_query")(spark, path)
    assert_same(df, con, HISTORY_REFERENCE_SQL[name])


OTHER_QUERIES = {
    "duplicate_page_fetches": "collection",
    "pages_outside_catalog": "collection",
    "train_test_membership": "modelling",
    "representative_row_per_unit": "modelling",
}
