"""Shared items, outliers and attribution on small made-up rows, against plain Python."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.operators import activity, affinity, balance, outliers


@pytest.mark.parametrize("largest", [0, 4, 1000])
def test_most_shared_is_exact_for_baskets_of_any_size(spark, largest):
    draw = random.Random(5)
    items = [f"i{n:02}" for n in range(30)]
    baskets = {f"u{n}": set(draw.sample(items, draw.choice([1, 2, 3, 5, 8]))) for n in range(25)} | {"hot": set(items[:24])}
    users = Counter(pair for basket in baskets.values() for pair in itertools.permutations(basket, 2))
    others = defaultdict(list)
    for (item, other), n in users.items():
        others[item].append((-n, other))
    want = {(item, rank, other, -n) for item, found in others.items() for rank, (n, other) in enumerate(sorted(found)[:5], 1)}
    rows = spark.createDataFrame([(user, item) for user, basket in baskets.items() for item in basket], "uid string, name string")
    assert {tuple(r) for r in affinity.most_shared(rows, largest=largest).collect()} == want


def test_far_values_of_even_odd_and_constant_groups(spark):
    groups = {"even": [1, 2, 3, 4, 5, 90], "odd": [-7, -7, -6, -5, 40], "flat": [3, 3, 3, 4], "one": [2], "wide": [-2**31, 0, 2**31 - 1]}
    want = set()
    for key, values in groups.items():
        median = statistics.median(values)
        spread = statistics.median(abs(v - median) for v in values)
        want |= {(key, v, float(median), float(spread)) for v in values if abs(v - median) > 5 * spread}
    rows = spark.createDataFrame([(key, v) for key, values in groups.items() for v in values], "word string, n int")
    assert {tuple(r) for r in outliers.far_values(rows, ["word"], "n").collect()} == want
    assert outliers.far_values(rows.where("false"), ["word"], "n").count() == 0


@pytest.mark.parametrize("width", [1, 7, 10**6])
def test_last_before_takes_the_latest_earlier_cause(spark, width):
    draw = random.Random(7)
    rows = [(i, draw.choice("ab"), draw.randint(1, 40), draw.choice(["pay", "push"])) for i in draw.sample(range(-200, 200), 120)]
    want = set()
    for key, user, time, event in rows:
        causes = [(t, -k) for k, u, t, e in rows if u == user and e == "push" and t < time]
        if event == "pay":
            want.add((key, -max(causes)[1], time - max(causes)[0]) if causes else (key, None, None))
    table = spark.createDataFrame(rows, "id bigint, uid string, time bigint, event string")
    assert {tuple(r) for r in activity.last_before(table, F.col("event") == "push", width=(0, width)).collect()} == want


def test_balance_follows_log_order_where_times_run_backwards(spark):
    day = 86_400_000
    rows = [("r", 1, 5.0, 0, 0), ("u", 1, 7.5, 3 * day, 1), ("u", 1, 9.0, 2 * day, 2), ("c", 2, None, 2 * day, 3),
            ("d", 2, None, 4 * day, 4), ("d", 2, None, 4 * day, 5)]
    changes = spark.createDataFrame([(*r[:4], "f", r[4], 0, r[4]) for r in rows],
                                    "op string, id bigint, amount double, ts_ms bigint, file string, pos bigint, partition int, offset bigint")
    got = [(str(r.day), r.rows, r.amount) for r in balance.closing_balances(changes).orderBy("day").collect()]
    assert got == [("1970-01-03", 2, 9.0), ("1970-01-04", 2, 9.0), ("1970-01-05", 1, 9.0)]
