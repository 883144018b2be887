"""Lookup joins past the broadcast bound: the salted shuffle path returns the same rows."""

import contextlib
import io

import pytest

import seclens.runtime as runtime
from seclens.operators import geocode, iplocate
from seclens.plans import catalog
from tests.compare import assert_same
from tests.conftest import data_root

CASES = {
    "geocode_with_aliases": (catalog.geocode_with_aliases, geocode.GEOCODE_WITH_ALIASES_SQL),
    "geocode_coverage": (catalog.geocode_coverage, geocode.GEOCODE_COVERAGE_SQL),
    "ip_geolocate_roles": (catalog.ip_geolocate_roles, iplocate.IP_GEOLOCATE_ROLES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_salted_path_matches_sql(spark, monkeypatch, name):
    monkeypatch.setattr(runtime, "BROADCAST_MAX_ROWS", 0)
    query, sql = CASES[name]
    root = str(data_root() / "odd")
    df = query(spark, root)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert "_salt_lookup" in buf.getvalue()
    assert_same(df, sql, root)
