"""Plan shape: range and lookup joins are hash joins, and no query evaluates Python."""

import contextlib
import io

import pytest

from seclens.plans import catalog
from tests.conftest import data_root

JOIN_QUERIES = ["geocode_by_city", "geocode_with_aliases", "geocode_city_state", "ip_geolocate",
                "ip_geolocate_roles", "top_n_other", "feature_table", "event_enrichment"]

ALL_QUERIES = [name for name in dir(catalog) if not name.startswith("_") and callable(getattr(catalog, name))
               and getattr(getattr(catalog, name), "__module__", "") == catalog.__name__]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_no_nested_loop_join(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, str(data_root() / "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, str(data_root() / "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_event_scan_prunes_columns(spark):
    plan = plan_text(catalog.encode_ordinal(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<event_id:bigint,severity:string>" in plan
