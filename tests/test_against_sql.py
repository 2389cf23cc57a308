"""Every query with a DuckDB restatement returns the same rows on the given tables: the
smallest scale and the copy with nulls, repeated rows and repeated keys."""

import inspect
import warnings

import pytest

from compare import assert_same_rows, data_dir
from salescope.plans import approx, cross_sell, csv_export, customers, invoicing, pos, projections, reports, retention, uploads

MODULES = [uploads, retention, customers, cross_sell, projections, invoicing, pos, reports, approx, csv_export]


def pairs():
    out = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sql = getattr(m, name.upper() + "_SQL", None)
            if fn.__module__ == m.__name__ and sql is not None:
                out.append(pytest.param(fn, sql, id=f"{m.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("fn,sql", pairs())
def test_query_matches_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert_same_rows(fn(spark, folder), sql, folder)
