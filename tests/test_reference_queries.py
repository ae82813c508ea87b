"""Each report with reference SQL, run on the sf0.01 tables by Spark and by DuckDB."""

import pytest

from contrail.plans import audits, delays, reference_sql, reports, stages
from frames import compare

MODULES = (delays, audits, stages, reports)


RENAMED = {"merge_departures": stages.merge_departures_query, "analysis_view": stages.analysis_view_query}


def library_query(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


STATEMENTS = reference_sql.all_queries()


@pytest.mark.parametrize("name", sorted(n for n in STATEMENTS if library_query(n) is not None))
def test_query_matches_reference_sql(spark, sf001, name):
    ok, message = compare(library_query(name)(spark, sf001), sf001, STATEMENTS[name])
    assert ok, message
