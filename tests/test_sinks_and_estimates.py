"""Round trips of the sinks, and the accuracy of the distinct-count estimates."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pulsebay.functions import event_ts
from pulsebay.operators.publish import publish_events
from pulsebay.plans import exports, mobile, streams
from pulsebay.sources import read_table
from pulsebay.sources.schemas import SHOP_EVENTS
from pulsebay.sources.sinks import export_csv, read_csv_text


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return repr(v) if isinstance(v, float) else str(v)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    names = [f.name for f in SHOP_EVENTS.fields]
    # Made-up rows with commas, quotes, line breaks, padding, empty text and nulls.
    awkward = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "", None, "ñandú"]
    rows = []
    for i, text in enumerate(awkward):
        row = {n: None for n in names}
        row.update(event_id=f"e{i}", user_id="u", event_type="purchase", timestamp="t",
                   product_name=text, amount=1.5 + i, processed=True)
        rows.append(tuple(row[n] for n in names))
    df = spark.createDataFrame(rows, SHOP_EVENTS)
    path = export_csv(df, str(tmp_path), "shop", now=dt.datetime(2025, 1, 2, 3, 4, 5))
    assert path.endswith("shop_20250102_030405")
    back = sorted(tuple(r) for r in read_csv_text(spark, path).select("event_id", "product_name", "amount", "processed").collect())
    want = sorted((f"e{i}", "" if t == "" else t, _text(1.5 + i), "true") for i, t in enumerate(awkward))
    assert back == want
    assert export_csv(df.limit(0), str(tmp_path), "empty") is None


def test_shop_export_job_reads_back_every_row(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = exports.shop_csv_export(spark, root)
    table = read_table(spark, root, "shop_events")
    want = table.select(*[F.col(c).cast("string") for c in exports.EXPORT_COLUMNS])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dashboard_export_sorts_once_and_skips_unreadable_times(spark, tmp_path, monkeypatch):
    # Made-up events: one comes twice, and some have no readable time.
    times = ["2025-01-02T00:00:00", "2025-01-03T00:00:00.5", "yesterday", "2025-01-02T00:00:00", "", "2025-01-01T23:00:00Z"]
    names = [f.name for f in SHOP_EVENTS.fields]

    def export(folder, times):
        rows = [tuple({"event_id": "e", "user_id": "u", "timestamp": t}.get(n) for n in names) for t in times]
        spark.createDataFrame(rows, SHOP_EVENTS).write.parquet(str(tmp_path / folder / "shop_events.parquet"))
        monkeypatch.setattr(exports, "run_folder", lambda *_: str(tmp_path / folder / "out"))
        return exports.dashboard_csv_export(spark, str(tmp_path / folder)).select("timestamp", "hour", "date")

    frame, asked = type(spark.range(1)), []
    is_empty = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda df: asked.append(df._jdf.queryExecution().optimizedPlan().toString()) or is_empty(df))
    export("some", times)
    written = [line.split(",") for part in sorted((tmp_path / "some" / "out").glob("ecommerce_events_*/part-*.csv"))
               for line in part.read_text().splitlines()[1:]]
    assert [(r[names.index("timestamp")], *r[-2:]) for r in written] == [
        ("2025-01-03 00:00:00.500000", "0", "2025-01-03"), ("2025-01-02 00:00:00.000000", "0", "2025-01-02"),
        ("2025-01-02 00:00:00.000000", "0", "2025-01-02"), ("2025-01-01 23:00:00.000000", "23", "2025-01-01")]
    assert export("none", ["yesterday", ""]).collect() == [] and not (tmp_path / "none" / "out").exists()
    # Looking for a first row doesn't sort the table.
    assert len(asked) == 2 and not any("Sort" in plan for plan in asked)


def test_clustered_layout_keeps_every_row(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {(r.table_name, r.event_date): r.rows for r in exports.clustered_layout(spark, root).collect()}
    want = {}
    for label, name in exports.LAYOUT_NAMES:
        per_date = (read_table(spark, root, name).groupBy(F.to_date(event_ts("timestamp")).alias("d")).count())
        want.update({(label, r.d): r["count"] for r in per_date.collect()})
    assert got == want


def test_published_values_parse_back_to_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    shop = read_table(spark, root, "shop_events")
    records = publish_events(read_table(spark, root, "sensor_readings"), shop,
                             read_table(spark, root, "mobile_events"))
    assert records.count() == sum(read_table(spark, root, t).count()
                                  for t in ("sensor_readings", "shop_events", "mobile_events"))
    back = (records.where(F.col("topic") == "ecommerce.events")
            .select(F.from_json("value", SHOP_EVENTS).alias("r")).select("r.*"))
    assert back.exceptAll(shop).count() == 0 and shop.exceptAll(back).count() == 0
    keys = records.where(F.col("topic") == "ecommerce.events").select("key").exceptAll(shop.select("user_id"))
    assert keys.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_version_adoption_within_five_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    exact = {r.version: r.unique_users for r in mobile.version_adoption(spark, root).collect()}
    approx = {r.version: r for r in mobile.approx_version_adoption(spark, root).collect()}
    assert set(approx) == set(exact)
    close = [abs(approx[v].approx_users - n) <= 0.05 * n for v, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)
    assert all(a.approx_users >= 1 for a in approx.values())


def test_approx_daily_users_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.day: r for r in streams.approx_daily_active_users_stream(spark, root).collect()}
    rows = duckdb.sql(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", value FROM '{root}/feed_messages.parquet' "
        "WHERE topic = 'ecommerce.events'").fetchall()
    import brute
    users, events = {}, {}
    for *_, value in rows:
        o = brute.obj_of(value)
        if o is None or not isinstance(o.get("user_id"), str):
            continue
        ts = brute.event_ts(o.get("timestamp"))
        if ts is None:
            continue
        users.setdefault(ts.date(), set()).add(o["user_id"])
        events[ts.date()] = events.get(ts.date(), 0) + 1
    assert set(got) == set(users)
    for day, r in got.items():
        assert r.events == events[day]
        assert abs(r.approx_users - len(users[day])) <= max(1, 0.05 * len(users[day]))
