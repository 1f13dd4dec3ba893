"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.conftest import duck
from tierlake.plans import comparison, learning, loads, loads_sql, queries, reference_sql

SQL = reference_sql.BY_QUERY | loads_sql.BY_QUERY
LIBRARY = {name: next((getattr(m, name) for m in (queries, learning, loads,) if hasattr(m, name)), None) for name in SQL}
CHECKED = sorted(n for n, f in LIBRARY.items() if f is not None)


@pytest.mark.parametrize("zone_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference(spark, name, zone_name, request):
    zone = request.getfixturevalue("zone" if zone_name == "sf0.001" else "odd_zone")
    df = LIBRARY[name](spark, zone)
    rel = duck(zone).execute(SQL[name])
    expected = rel.fetchall()
    assert df.columns == [d[0] for d in rel.description]
    got = df.collect()
    only_spark, only_ref = comparison.difference(got, expected)
    assert not only_spark and not only_ref, (list(only_spark.items())[:3], list(only_ref.items())[:3])
    if name == "canonical_order":
        assert [comparison.normalise(tuple(r)) for r in got] == [comparison.normalise(tuple(r)) for r in expected]
