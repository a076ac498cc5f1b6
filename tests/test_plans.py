"""Physical plans: filters and projections reach the scan, top-n avoids a global
sort, and no job runs Python row by row."""

import os

import pytest

from pulsebay.plans import dashboard, ingest, mobile, sensors, shop


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projection_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(sensors.readings_for(spark, root))
    assert "PushedFilters: [IsNotNull(city), IsNotNull(sensor_type), EqualTo(city," in plan
    scan = _plan(shop.table_scan(spark, root))
    assert "ReadSchema: struct<event_id:string,user_id:string,event_type:string,timestamp:string>" in scan
    since = _plan(sensors.readings_since(spark, root))
    assert "GreaterThanOrEqual(timestamp,2025-11-15)" in since


def test_top_n_has_no_global_sort(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (shop.top_viewed_products, shop.top_spenders, mobile.top_devices, sensors.sensors_near):
        plan = _plan(job(spark, root))
        assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("module", [shop, sensors, mobile, dashboard, ingest])
def test_no_python_in_plans(spark, data_dir, module):
    root = os.path.join(data_dir, "sf0.01")
    for name in dir(module):
        job = getattr(module, name)
        if name.startswith("_") or not callable(job) or name.isupper() or name in (
                "api_envelope_ingest", "aircraft_lookup_ingest", "event_publishing"):
            continue
        if getattr(job, "__module__", None) != module.__name__:
            continue
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_repeats_are_dropped_after_parsing(spark, data_dir):
    """No whole message text crosses the network in jobs that report a few fields of it."""
    for job in (ingest.required_fields_check, ingest.schema_validation, ingest.dialect_conform,
                ingest.envelope_flatten, ingest.ingest_reject_summary):
        plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
        above_scan = plan[:plan.rindex("Exchange hashpartitioning(")]
        assert "value#" not in above_scan, job.__name__
