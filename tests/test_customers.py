"""Customer and history jobs on small made-up tables."""

import datetime as dt

from pulsebay.operators import customers, ingest, mobile, redelivery, sensors
from pulsebay.session import apply_settings
from pulsebay.sources.schemas import FEED_MESSAGES, MOBILE_EVENTS, SENSOR_READINGS, SHOP_EVENTS
from pulsebay.sources.sinks import write_topic_files


def table(spark, schema, rows):
    apply_settings(spark)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def at(minute):
    return f"2025-03-02T10:{minute:02d}:00Z"


def shop(spark, *rows):
    names = ("user_id", "event_type", "timestamp", "product_id", "product_price")
    return table(spark, SHOP_EVENTS, [dict(zip(names, row), event_id=f"e{i}", session_id="s", inserted_at="t")
                                      for i, row in enumerate(rows)])


def test_carts_hold_what_was_added_last(spark):
    events = shop(spark, ("a", "add_to_cart", at(1), "p", 5.0), ("a", "purchase", at(2), "p"),
                  ("a", "add_to_cart", at(3), "p", 7.0), ("a", "add_to_cart", at(3), "p", 6.0),
                  ("a", "add_to_cart", at(4), "q", None), ("a", "remove_from_cart", at(4), "q"),
                  ("a", "add_to_cart", "soon", "r", 1.0), ("b", "add_to_cart", at(5), "q", None))
    rows = {(r.user_id, r.product_id): r.price for r in customers.open_carts(events).collect()}
    assert rows == {("a", "p"): 7.0, ("b", "q"): None}


def test_recommendations_count_buyers_once(spark):
    buys = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("b", "z"), ("c", "x"), ("d", "w")]
    events = shop(spark, *[(user, "purchase", at(1), product) for user, product in buys])
    rows = sorted(tuple(r) for r in customers.product_recommendations(events, n=1).collect())
    assert rows == [("x", 1, "y", 2, 2 / 3), ("y", 1, "x", 2, 1.0), ("z", 1, "x", 1, 1.0)]


def test_users_come_back_in_later_weeks(spark):
    # 2025-03-02 is a Sunday.
    events = shop(spark, ("a", "login", "2025-03-02T00:00:00Z"), ("a", "login", "2025-03-16T00:00:00Z"),
                  ("b", "login", "2025-03-08T23:59:59Z"))
    rows = sorted(tuple(r) for r in customers.weekly_retention(events).collect())
    week = dt.date(2025, 3, 2)
    assert rows == [(week, 0, 2, 100.0), (week, 2, 1, 50.0)]


def test_clean_table_is_stable(spark):
    row = {"event_id": "e", "user_id": "a", "event_type": "login", "timestamp": at(1)}
    events = table(spark, SHOP_EVENTS, [{**row, "inserted_at": "2"}, {**row, "inserted_at": "1"},
                                        {**row, "user_id": "b", "inserted_at": "3"},
                                        {**row, "event_id": "f", "inserted_at": "4"}])
    clean = redelivery.clean_table(events)
    rows = sorted((r.event_id, r.user_id, r.inserted_at, r.copies, r.conflicting) for r in clean.collect())
    assert rows == [("e", "a", "1", 2, True), ("e", "b", "3", 1, True), ("f", "a", "4", 1, False)]
    again = redelivery.clean_table(clean.select(*events.columns)).collect()
    assert sorted((r.event_id, r.user_id, r.inserted_at, r.copies, r.conflicting) for r in again) == [
        (*r[:3], 1, r[4]) for r in rows]


def test_trail_stops_before_the_crash(spark):
    def event(name, minute, kind, screen=None, stored="1", place=None):
        return {"event_id": name, "user_id": "u", "session_id": "s", "event_type": kind, "timestamp": at(minute),
                "screen_name": screen, "inserted_at": stored, "location": place}

    events = table(spark, MOBILE_EVENTS, [
        event("a", 1, "crash"), event("c", 2, "screen_view", "cart"), event("b", 2, "user_action"),
        event("b", 2, "user_action", stored="2"), event("d", 3, "crash"), event("e", 3, "screen_view", "home"),
        event("f", 4, "screen_view", "x", place=("ES", None)), event("f", 4, "screen_view", "x", place=(None, "ES")),
        event("g", 5, "crash")])
    rows = {r.event_id: (r.seconds_before, r.trail) for r in mobile.crash_trail(events, n=3).collect()}
    assert rows == {"a": (0.0, []), "d": (120.0, ["crash", "user_action", "screen_view:cart"]),
                    "g": (240.0, ["screen_view:home", "screen_view:x", "screen_view:x"])}


def test_outliers_do_not_depend_on_the_level(spark):
    def readings(shift):
        values = [10.0, 11.0] * 10 + [60.0, float("nan"), float("inf"), None]
        rows = [{"sensor_id": "s", "sensor_type": "humidity", "timestamp": str(i), "value": v if v is None else v + shift}
                for i, v in enumerate(values)]
        return table(spark, SENSOR_READINGS, rows + [{"sensor_id": "same", "sensor_type": "humidity", "value": 0.1}] * 3)

    for shift in (0.0, 1000.0):
        [row] = sensors.sensor_outliers(readings(shift)).collect()
        assert row.timestamp == "20" and abs(row.deviation - 4.4667) < 1e-3


def message(offset, value):
    return (ingest.RAW_TOPIC, 0, offset, None, value, None)


def test_aircraft_that_returns_to_an_owner_starts_a_period(spark):
    def seen(offset, time, owner):
        return message(offset, f'{{"source": "adsbdb", "timestamp": {time}, "payload": {{"mode_s": "M", {owner}}}}}')

    apply_settings(spark)
    feed = spark.createDataFrame(
        [seen(0, 10, '"registered_owner": "A"'), seen(1, 30, '"registered_owner": "A"'),
         seen(2, 20, '"registered_owner": null'), seen(2, 20, '"registered_owner": null'), seen(3, 15, '"registered_owner": "A"'),
         seen(4, 12.5, '"registered_owner": "B"'), seen(5, 40, '"registered_owner": "C", "registered_owner": "A"')],
        FEED_MESSAGES)
    rows = sorted(tuple(r) for r in ingest.aircraft_history(feed).collect())
    assert rows == [("M", 1, None, "A", 10, 20, 2), ("M", 2, None, None, 20, 30, 1), ("M", 3, None, "A", 30, None, 2)]


def test_second_append_keeps_every_message(spark, tmp_path):
    path = str(tmp_path / "topic")
    for text in ("one", "two"):
        write_topic_files(spark.createDataFrame([("t", "k", text)], "topic string, key string, value string"), path)
    assert ingest.distinct_messages(spark.read.parquet(path)).count() == 2
