"""Past descriptions, changed days, sessions, activity, prices, identities and best sellers."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.jobs import insight_sql as S
from orderlake.jobs import insights, reports, streams, tables
from orderlake.operators import activity
from orderlake.operators.as_of import join_as_of
from orderlake.operators.identities import customer_identities
from orderlake.plans.running_report import RunningReport, differences, figures
from tests import bruteforce as B
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (reports.star_lookup_as_of, S.STAR_LOOKUP_AS_OF_SQL),
    (tables.restate_daily_report, S.RESTATE_DAILY_REPORT_SQL),
    (insights.buying_sessions, S.BUYING_SESSIONS_SQL),
    (insights.price_outliers, S.PRICE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows([tuple(r) for r in query(spark, data_dir).collect()], duck(data_dir).execute(sql).fetchall())


def test_descriptions_between_and_outside_of_periods(spark):
    history = spark.createDataFrame([("a", 10, 20, "x"), ("a", 20, 30, None), ("a", 40, None, "y"), (None, 0, None, "z")], "k string, valid_from int, valid_to int, d string")
    rows = spark.createDataFrame([(k, t) for k in ("a", "b", None) for t in (5, 10, 19, 20, 30, 39, 40, 99, None)] * 2, "k string, t int")

    def valid(k, t):
        return next((d for key, first, last, d in [("a", 10, 20, "x"), ("a", 40, None, "y"), (None, 0, None, "z")] if k == key and t is not None and t >= first and (last is None or t < last)), None)

    got = join_as_of(rows, history, "k", "t", ["d"]).collect()
    assert Counter(map(tuple, got)) == Counter((r.k, r.t, valid(r.k, r.t)) for r in rows.collect())


def test_report_follows_changes_without_reading_all_orders(spark, tmp_path):
    report = RunningReport(spark, str(tmp_path / "r"), "product_id", "string")
    kind = "product_id string, quantity int, price decimal(10,2)"
    rng = random.Random(1)
    orders = spark.createDataFrame([], kind)
    report.apply(figures(orders, "product_id"), 0)
    assert report.read().count() == 0
    now: list = []
    for version in range(1, 5):
        left = [o for o in now if rng.random() < 0.5]
        new = left + [(rng.choice(["a", "b", None]), rng.randint(1, 5), rng.choice([None, "1.10", "0.00"])) for _ in range(4)]
        old_df, new_df = (spark.createDataFrame(x, "product_id string, quantity int, price string").withColumn("price", F.col("price").cast("decimal(10,2)")) for x in (now, new))
        for _ in range(2):  # a repeated batch changes nothing
            report.apply(differences(old_df, new_df, "product_id"), version)
        now = new
        expected = new_df.groupBy("product_id").agg(F.count("*"), F.sum("quantity"), F.sum(F.col("quantity") * F.col("price")).cast("decimal(31,2)"))
        assert_same_rows(report.read().collect(), expected.collect())


def test_active_customers_are_close_to_exact(spark, small_dir):
    seen = defaultdict(set)
    for day, customer in reports.fct_order(spark, small_dir).select("order_date", "customer_id").collect():
        seen[day].add(customer)
    got = {r.day: r for r in insights.active_customers(spark, small_dir).collect()}
    first, last = min(seen), max(seen)
    assert set(got) == {first + dt.timedelta(days=i) for i in range((last - first).days + 1)}
    for day, row in got.items():
        for name, days in activity.PERIODS.items():
            exact = len(set().union(*[seen.get(day - dt.timedelta(days=i), set()) for i in range(days)]))
            assert abs(row[name] - exact) <= 0.05 * exact
    summaries = activity.daily_customers(reports.fct_order(spark, small_dir))
    exact = len(set().union(*[c for d, c in seen.items() if dt.date(2024, 2, 10) <= d <= dt.date(2024, 6, 3)]))
    assert abs(activity.distinct_customers(summaries, "2024-02-10", "2024-06-03").first()[0] - exact) <= 0.05 * exact


def test_prices_of_categories_occur_and_have_their_place(spark, small_dir):
    groups = defaultdict(list)
    for r in reports.star_lookup(spark, small_dir).where("price is not null").select("product_category", "order_date", "price").collect():
        groups[r.product_category, r.order_date.replace(day=1)].append(r.price)
    got = insights.monthly_category_prices(spark, small_dir).collect()
    assert {(r.product_category, r.month): r.orders for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = groups[r.product_category, r.month]
        for point, price in ((0.1, r.low_price), (0.5, r.median_price), (0.9, r.high_price)):
            assert price in values
            assert sum(v < price for v in values) / len(values) <= point + 0.01 and sum(v <= price for v in values) / len(values) >= point - 0.01


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_identities_match_a_comparison_of_all_pairs(spark):
    # Made-up names over few letters, so that many lie one character apart.
    rng = random.Random(4)
    names = ["".join(rng.choices("ab Cé", k=rng.randint(0, 7))) for _ in range(250)]
    rows = [(str(i), name if i % 40 else None, rng.choice(["US", "unknown"])) for i, name in enumerate(names)] + [(f"x{i}", "Same Name", "US") for i in range(50)]
    keys = {i: ((name or "").replace(" ", "").lower(), country) for i, name, country in rows}
    root = {i: i for i in keys}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = [i for i in keys if keys[i][0]]
    for i in ids:
        for j in ids:
            if keys[i][1] == keys[j][1] and near(keys[i][0], keys[j][0]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    sizes = Counter(map(find, ids))
    expected = sorted((i, find(i)) for i in ids if sizes[find(i)] > 1)
    got = customer_identities(spark.createDataFrame(rows, "account_id string, customer_name string, country string"))
    assert sorted((r.account_id, r.identity) for r in got.collect()) == expected
    assert customer_identities(spark.createDataFrame([], "account_id string, customer_name string, country string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_sellers_are_within_their_bound(spark, folder):
    exact: Counter = Counter()
    for m in pq.read_table(os.path.join(data_root(), folder, "order_messages.parquet")).to_pylist():
        ok, fields = B.decode_value(m["value"]) if m["error"] is None else (False, None)
        reason, row = B.check_record(["" if v is None else v for v in fields]) if ok else ("bad", None)
        if reason is None and row[5] is not None:
            exact[row[5]] += 1
    allowed = exact.total() / 1000
    got = dict(map(tuple, streams.streaming_best_sellers(spark, os.path.join(data_root(), folder)).collect()))
    assert len(got) <= 1000 and set(got) <= set(exact)
    assert all(abs(n - exact[p]) <= allowed for p, n in got.items())
    assert {p for p, n in exact.items() if n > allowed} <= set(got) or len(exact) > 1000
