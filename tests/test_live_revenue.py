"""Minutes are published once when they close, corrected when late purchases come, and kept over restarts."""

import datetime as dt

from pyspark.sql import functions as F
from test_streaming import _msg, _write

from pulsebay.sources import stream_feed
from pulsebay.streaming.revenue import read_published, start_live_revenue

TOPIC = "ecommerce.events"


def _buy(offset, minute, amount=1.0, second=0, **kw):
    at = dt.datetime(2025, 10, 1, 12) + dt.timedelta(minutes=minute, seconds=second)
    return _msg(TOPIC, 0, offset, {"event_id": "e", "user_id": "u", "event_type": "purchase", "amount": amount,
                                   "timestamp": at.isoformat(), **kw})


def test_minutes_close_once_and_are_corrected(spark, tmp_path):
    src, folder = tmp_path / "in", str(tmp_path / "job")
    src.mkdir()
    batches = [
        # Made-up purchases; minute 0 closes with the one at minute 3, and a view doesn't count.
        ([_buy(0, 0, 5.0), _buy(1, 0, None), _buy(1, 0, 2.0, 59), _buy(2, 3), _buy(3, 9, event_type="page_view")],
         {0: (2, 7.0, "closed")}, (3, 8.0)),
        ([_buy(4, 0, 1.5), _buy(2, 3), _buy(5, 4)], {0: (3, 8.5, "correction"), 1: None}, (5, 10.5)),  # one repeated capture
        ([_buy(6, 60), _buy(7, 3)], {3: (2, 2.0, "closed"), 4: (1, 1.0, "closed")}, (7, 12.5)),
        ([_buy(8, 20), _buy(9, 59)], {20: (1, 1.0, "correction"), 59: None}, (9, 14.5)),
    ]
    for number, (rows, published, totals) in enumerate(batches):
        _write(src, f"feed_{number}", [r for r in rows if '"amount": null' not in r[4]])
        start_live_revenue(stream_feed(spark, str(src), name="feed_*"), folder, lateness=120).awaitTermination()  # a restart each
        got = {(r.minute.hour - 12) * 60 + r.minute.minute: (r.purchases, r.revenue, r.kind)
               for r in spark.read.parquet(f"{folder}/published/batch_id={number}").collect()}
        assert got == {minute: row for minute, row in published.items() if row}
        now = spark.read.parquet(f"{folder}/totals/batch_id={number}").first()
        assert (now.purchases, now.revenue) == totals
    last = read_published(spark, folder).select(F.date_format("minute", "HH:mm").alias("at"), "purchases").collect()
    assert {tuple(r) for r in last} == {("12:00", 3), ("12:03", 2), ("12:04", 1), ("12:20", 1)}
