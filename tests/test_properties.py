"""Properties: the field-wise merge does not depend on batch boundaries or batch
order, and reports that partition users add up to all users."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsebay.operators import dashboard
from pulsebay.operators.upsert import finish, merge_changes, to_changes
from pulsebay.sources import read_table

FIELDS = ("a", "b")
KEYS = ("k",)

change = st.tuples(
    st.integers(0, 2),                       # key
    st.integers(0, 50),                      # offset
    st.integers(0, 1),                       # partition
    st.one_of(st.none(), st.integers(0, 9)), # value of a (None: explicit null)
    st.booleans(),                           # message carries a
    st.one_of(st.none(), st.integers(0, 9)),
    st.booleans(),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(change, min_size=1, max_size=12, unique_by=lambda r: (r[1], r[2])),
       cut=st.integers(0, 12))
def test_merge_is_independent_of_batches(spark, rows, cut):
    df = spark.createDataFrame(
        [(k, o, p, a, ha, b, hb) for k, o, p, a, ha, b, hb in rows],
        "k int, offset int, partition int, a int, has_a boolean, b int, has_b boolean",
    ).withColumn("seq", F.struct("offset", "partition"))
    changes = to_changes(df, KEYS, FIELDS)
    whole = sorted(finish(merge_changes(changes, KEYS, FIELDS), KEYS, FIELDS).collect())
    first, second = changes.limit(cut), changes.subtract(changes.limit(cut))
    for one, two in ((first, second), (second, first)):
        step = merge_changes(one, KEYS, FIELDS)
        both = merge_changes(step.unionByName(merge_changes(two, KEYS, FIELDS)), KEYS, FIELDS)
        assert sorted(finish(both, KEYS, FIELDS).collect()) == whole
    # Each field is the value of the last-arriving row that carried it.
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        want_a = [r[3] for r in mine if r[4]]
        want_b = [r[5] for r in mine if r[6]]
        got = [r for r in whole if r.k == key][0]
        assert got.a == (want_a[-1] if want_a else None)
        assert got.b == (want_b[-1] if want_b else None)


def test_segments_add_up_to_users(spark, data_dir):
    events = dashboard.valid_events(read_table(spark, os.path.join(data_dir, "odd"), "shop_events"))
    users = events.select("user_id").distinct().count()
    assert sum(r.users for r in dashboard.frequency_segments(events).collect()) == users
    assert sum(r.users for r in dashboard.frequency_histogram(events).collect()) == users
    with_category = events.where(F.col("product_category").isNotNull()).select("user_id").distinct().count()
    assert sum(r.users for r in dashboard.top_category_segments(events).collect()) == with_category
