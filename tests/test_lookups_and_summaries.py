"""Neighbours against all pairs, sketches against exact figures, and what a laid-out table lets filters skip."""

import glob
import math
import os
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pulsebay.functions import event_ts
from pulsebay.operators import nearest, summaries
from pulsebay.operators.layout import BITS, on_curve, range_bounds, write_for_lookups
from pulsebay.operators.nearest import nearest_sensors, sensor_places
from pulsebay.plans import mobile, sensors, shop
from pulsebay.session import apply_settings
from pulsebay.sources import read_table


def distances(places):
    lon, lat = np.radians(np.array([p[1:] for p in places], float)).T
    a = (np.sin((lat[:, None] - lat) / 2) ** 2
         + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    return 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(a, 1)))


def check_neighbours(places, rows, n):
    """Ranks, distances and, where distances differ, ids equal those from comparing every two sensors."""
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.rank):
        got[r.sensor_id].append((r.neighbour_id, r.distance_m, r.rank))
    at, away = {p[0]: i for i, p in enumerate(places)}, distances(places)
    scale = None
    assert len(got) == (len(places) if len(places) > 1 else 0)
    for own, near in got.items():
        assert [r for _, _, r in near] == list(range(1, min(n, len(places) - 1) + 1)) and own not in {i for i, _, _ in near}
        row = np.delete(away[at[own]], at[own])
        for (other, metres, _), best in zip(near, np.sort(row), strict=False):
            if scale is None and best > 1000:
                scale = metres / best  # the library's Earth radius
            assert math.isclose(metres, away[at[own]][at[other]] * (scale or 1), rel_tol=1e-3, abs_tol=0.01)
            assert math.isclose(away[at[own]][at[other]], best, rel_tol=1e-7, abs_tol=0.01)
        ties = [i for i, metres, _ in near if metres == near[0][1]]
        assert ties == sorted(ties)


def test_nearest_sensors(spark, data_dir):
    draw = np.random.default_rng(4)
    places = [(f"s{i:04}", float(lon), float(lat)) for i, (lon, lat) in enumerate(draw.uniform((-180, -90), (180, 90), (150, 2)))]
    places += [(f"city{i:03}", float(-99 + x / 1e3), float(19 + y / 1e3)) for i, (x, y) in enumerate(draw.standard_normal((150, 2)))]
    places += [(f"same{i:03}", 10.0, 50.0) for i in range(40)]  # a third of a city in one spot
    places += [("west", -179.9999, 0.0), ("east", 179.9999, 0.0), ("pole1", 0.0, 89.9999), ("pole2", 180.0, 89.9999), ("south", 5.0, -90.0)]
    frame = spark.createDataFrame(places, "sensor_id string, lon double, lat double")
    rows = nearest_sensors(frame).collect()
    check_neighbours(places, rows, 5)
    first = {r.sensor_id: r.neighbour_id for r in rows if r.rank == 1}
    assert first["west"] == "east" and first["pole1"] == "pole2" and first["same000"] == "same001" and first["same009"] == "same000"
    for few in (places[:1], places[:3], places[:0]):
        small = spark.createDataFrame(few, frame.schema)
        check_neighbours(few, nearest_sensors(small).collect(), 5) if few else None
    root = os.path.join(data_dir, "odd")
    apply_settings(spark)
    real = [tuple(r) for r in sensor_places(read_table(spark, root, "sensor_readings")).collect()]
    check_neighbours(real, sensors.sensor_neighbours(spark, root).collect(), 5)


def test_nearest_sensors_in_other_leaves(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_PLACES", 7)
    draw = np.random.default_rng(8)
    places = [(f"s{i:04}", float(lon), float(lat)) for i, (lon, lat) in enumerate(draw.uniform((-180, -90), (180, 90), (120, 2)))]
    places += [(f"city{i:03}", float(179.99 + x / 1e2), float(y / 1e2)) for i, (x, y) in enumerate(draw.uniform(-1, 0.9, (200, 2)))]
    places += [(f"spot{i:03}", float(10 + x / 1e9), 50.0) for i, x in enumerate(draw.uniform(0, 1, 20))]
    places += [("west", -179.9999, 0.0), ("pole1", 0.0, 89.9999), ("pole2", 180.0, 89.9999), ("alone", 100.0, -89.0)]
    frame = spark.createDataFrame(places, "sensor_id string, lon double, lat double")
    leaves = nearest._leaves(frame.selectExpr("*", "cos(radians(lat)) * cos(radians(lon)) x", "cos(radians(lat)) * sin(radians(lon)) y",
                                              "sin(radians(lat)) z"), 7).groupBy("leaf").count().collect()
    assert len(leaves) > 40 and all(r["count"] <= 7 or r.leaf.level == nearest.LEVELS for r in leaves)
    check_neighbours(places, nearest_sensors(frame).collect(), 5)


def test_abandonment_from_daily_summaries(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = {r.day: r for r in shop.abandonment_trend(spark, root).collect()}
    table = read_table(spark, root, "shop_events")
    rows = (table.select("user_id", "event_type", F.to_date(event_ts("timestamp")).alias("day"))
            .where("day is not null").distinct().collect())
    days = sorted({r.day for r in rows})
    carts, buyers = defaultdict(set), defaultdict(set)
    for r in rows:
        if r.event_type in ("add_to_cart", "purchase"):
            (carts if r.event_type == "add_to_cart" else buyers)[r.day.toordinal()].add(r.user_id)

    def exact(first, last):
        users = set().union(*(carts[d] for d in range(first, last + 1)))
        return len(users), len(users - set().union(*(buyers[d] for d in range(first, last + 1))))

    wanted = {d: exact(d - 6, d) for d in range(days[0].toordinal(), days[-1].toordinal() + 1)}
    assert {d.toordinal() for d in got} == {d for d, (users, _) in wanted.items() if users}
    for day, r in got.items():
        users, left = wanted[day.toordinal()]
        assert abs(r.cart_users - users) <= 0.05 * users and abs(r.abandoned_users - left) <= 0.05 * users
    month = summaries.abandonment_between(summaries.cart_summaries(table), str(days[3]), str(days[30])).first()
    users, left = exact(days[3].toordinal(), days[30].toordinal())
    assert abs(month.cart_users - users) <= 0.05 * users and abs(month.abandoned_users - left) <= 0.05 * users


def test_session_lengths_from_daily_summaries(spark, data_dir):
    for folder in ("sf0.1", "odd"):
        root = os.path.join(data_dir, folder)
        got = {(r.platform, r.day): r for r in mobile.session_length_percentiles(spark, root).collect()}
        lengths = defaultdict(list)
        for r in (read_table(spark, root, "mobile_events").where("event_type = 'session_end' and session_duration_sec is not null")
                  .select("platform", "session_duration_sec", F.to_date(event_ts("timestamp")).alias("day")).where("day is not null").collect()):
            lengths[r.platform, r.day].append(r.session_duration_sec)
            lengths[r.platform, None].append(r.session_duration_sec)
        assert set(got) == set(lengths)
        for key, values in lengths.items():
            row, values = got[key], np.array(values)
            assert row.sessions == len(values)
            for share, value in ((50, row.median), (95, row.p95), (99, row.p99)):
                assert value in values and 100 * (values <= value).mean() >= share - 1 and 100 * (values < value).mean() <= share + 1


def test_filters_on_two_columns_skip_most_row_groups(spark, data_dir, tmp_path):
    apply_settings(spark)
    table = read_table(spark, os.path.join(data_dir, "sf0.1"), "shop_events")
    path = str(tmp_path / "laid")
    keys = {"user": F.col("user_id"), "type": F.col("event_type"), "time": F.unix_micros(event_ts("timestamp")), "product": F.col("product_name")}
    write_for_lookups(table, path, keys, 60, row_group_bytes=1 << 16)
    assert spark.read.parquet(path).count() == table.count()
    groups = []
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        for i in range(meta.num_row_groups):
            group = meta.row_group(i)
            stats = {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
            groups.append((group.num_rows, {c: (stats[c].min, stats[c].max) if stats[c].has_min_max else None
                                            for c in ("user_id", "event_type", "timestamp", "product_name")}))
    usual = {c: table.where(F.col(c).isNotNull() & (F.col("event_type") == "product_view")).orderBy(F.hash("event_id")).first()[c]
             for c in ("user_id", "event_type", "timestamp", "product_name")}
    total = sum(n for n, _ in groups)

    def read(*columns):
        return sum(n for n, stats in groups if all(stats[c] and stats[c][0] <= usual[c] <= stats[c][1] for c in columns)) / total

    shares = {(a, b): read(a, b) for a in usual for b in usual if a < b}
    assert max(shares.values()) < 0.5, shares


def test_place_on_the_curve_follows_the_ranks_of_the_keys(spark):
    # Made-up rows: null keys, a row that comes twice and times that can't be read.
    users = ["u1", "u2", "u2", None, "u3", ""]
    times = ["2025-01-01T00:00:00", "2025-01-02T00:00:00", "2025-01-02T00:00:00", "yesterday", None, "2025-01-03T00:00:00"]
    rows = spark.createDataFrame(list(zip(users, times, strict=True)), "user string, timestamp string")
    keys = {"user": F.col("user"), "time": F.unix_micros(event_ts("timestamp"))}
    bounds = range_bounds(rows, keys)
    placed = on_curve(rows, keys, bounds)

    def place(*values):
        # A rank takes as many bits as its key needs, from the top of the curve on.
        ranks = [(0 if v is None else bisect_right(b, v) + 1) << BITS + 1 - (len(b) + 1).bit_length()
                 for v, b in zip(values, bounds.values(), strict=True)]
        return int("".join(str(r >> bit & 1) for bit in reversed(range(BITS + 1)) for r in ranks), 2)

    found = placed.select("user", keys["time"].alias("time"), "_place").collect()
    assert len(found) == len(users) and placed.columns == ["user", "timestamp", "_place"]
    assert [r._place for r in found] == [place(r.user, r.time) for r in found]
    # The time text is parsed once a row, not at every step of the search for its rank.
    assert placed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
