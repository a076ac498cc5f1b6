"""Linked accounts against a union-find, and the purchase forecast against what users did later."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pulsebay.functions import event_ts
from pulsebay.operators import customers as ops
from pulsebay.operators import propensity
from pulsebay.plans import customers
from pulsebay.session import apply_settings
from pulsebay.sources import read_table

CUTOFF = customers.FORECAST_FROM


def groups(rows):
    """User to (first user, members) for all users that an address links to another."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for user, ip in {(r.user_id, r.ip_address) for r in rows if r.ip_address and r.user_id is not None}:
        parent[find(("user", user))] = find(("ip", ip))
    members = {}
    for kind, name in list(parent):
        if kind == "user":
            members.setdefault(find((kind, name)), []).append(name)
    return {user: (min(users), len(users)) for users in members.values() if len(users) > 1 for user in users}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_accounts_match_union_find(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = read_table(spark, root, "shop_events").select("user_id", "ip_address").collect()
    found = customers.linked_accounts(spark, root).collect()
    assert {r.user_id: (r.group_id, r.members) for r in found} == groups(rows)
    assert len(found) == len({r.user_id for r in found})


def test_long_chains_and_busy_addresses_are_one_group_each(spark):
    chain = [(f"c{i:03d}", f"ip{i + k}") for i in range(60) for k in (0, 1)]
    busy = [(f"b{i:03d}", "shared") for i in range(300)]
    odd = [("x", None), ("y", None), ("x", ""), ("y", ""), (None, "ip0"), ("z", "own"), ("z", "own")]
    frame = spark.createDataFrame(chain + busy + odd, "user_id string, ip_address string")
    rows = ops.linked_accounts(frame).collect()
    assert {(r.group_id, r.members) for r in rows} == {("c000", 60), ("b000", 300)} and len(rows) == 360
    assert ops.linked_accounts(frame.limit(0)).collect() == []


def area(ranked):
    """Share of buyer and other pairs in which the buyer ranks higher; ties count half."""
    buyers, others = ([score for score, bought in ranked if bought is kind] for kind in (True, False))
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))


def test_forecast_beats_ranking_by_purchases(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    chance = {r.user_id: r.probability for r in customers.purchase_propensity(spark, root).collect()}
    shop = read_table(spark, root, "shop_events").withColumn("ts", event_ts("timestamp"))
    start, end = F.lit(str(CUTOFF)).cast("timestamp"), F.lit(str(CUTOFF + dt.timedelta(days=7))).cast("timestamp")
    buys = F.col("event_type") == "purchase"
    truth = {r.user_id: r for r in shop.groupBy("user_id").agg(
        F.count_if(F.col("ts") < start).alias("events"), F.count_if(buys & (F.col("ts") < start)).alias("before"),
        F.count_if(buys & (F.col("ts") >= start) & (F.col("ts") < end)).alias("after")).collect()}
    assert set(chance) == {user for user, r in truth.items() if r.events}
    bought = {user: truth[user].after > 0 for user in chance}
    ours = area([(chance[user], bought[user]) for user in chance])
    assert ours >= area([(truth[user].before, bought[user]) for user in chance])
    share = sum(bought.values()) / len(bought)
    assert abs(sum(chance.values()) / len(chance) - share) <= share / 4


def test_later_events_do_not_change_the_forecast(spark, data_dir):
    apply_settings(spark)
    shop = read_table(spark, os.path.join(data_dir, "sf0.01"), "shop_events")
    early = shop.where(event_ts("timestamp") < F.lit(str(CUTOFF)).cast("timestamp"))
    first, second = (sorted(map(tuple, propensity.purchase_propensity(x, CUTOFF).collect())) for x in (shop, early))
    assert first == second and len(first) > 200


def test_backtest_reports_the_last_known_week(spark, data_dir):
    row, = customers.propensity_backtest(spark, os.path.join(data_dir, "sf0.1")).collect()
    assert row.auc >= row.auc_by_purchases - 0.01 and 0 < row.buyers_share < 1
    assert abs(row.average_probability - row.buyers_share) <= row.buyers_share / 4


def test_forecast_without_a_past(spark):
    apply_settings(spark)
    rows = [("a", "purchase", "2025-11-22T10:00:00Z"), ("b", "login", "soon"), ("c", "login", "2025-11-23T00:00:00Z")]
    shop = spark.createDataFrame(rows, "user_id string, event_type string, timestamp string")
    assert [tuple(r) for r in propensity.purchase_propensity(shop, CUTOFF).collect()] == [("a", 0.5)]
    assert propensity.purchase_propensity(shop.limit(0), CUTOFF).collect() == []
