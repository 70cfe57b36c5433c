"""Merged customers against a plain search over shared emails and phones."""

import re
from collections import Counter, defaultdict

from lavka.operators.persons import kept_ids
from lavka.plans.timeline_jobs import merge_duplicate_customers_job
from lavka.sources.store import read_orders, read_table
from tests.conftest import data_dir


def smallest_ids(customers):
    values, own = defaultdict(set), defaultdict(set)
    for c in customers:
        for v in (("e", (c.email or "").strip(" ").lower()), ("p", re.sub("[^0-9]", "", c.phone or ""))):
            if v[1]:
                values[v].add(c.id), own[c.id].add(v)
    found = {}
    for start in sorted(c.id for c in customers):
        queue = [start]
        while queue:
            at = queue.pop()
            if at not in found:
                found[at] = start
                queue += [x for v in own[at] for x in values[v] if x not in found]
    return found


def test_merged_customers_and_their_orders(spark, tmp_path):
    d, out = data_dir("sf0.01"), str(tmp_path / "merged")
    customers, orders = read_table(spark, d, "shop_customer").collect(), read_orders(spark, d).collect()
    want = smallest_ids(customers)
    n = Counter(o.customer_id for o in orders)
    rows = merge_duplicate_customers_job(spark, d, out).collect()
    assert sorted(map(tuple, rows)) == sorted((c, k, n[c] if c != k else 0) for c, k in want.items())
    assert any(c != k for c, k in want.items())
    left = read_table(spark, out, "shop_customer")
    assert {r.id for r in left.collect()} == set(want.values())
    assert Counter(o.customer_id for o in read_orders(spark, out).collect()) == Counter(want.get(o.customer_id, o.customer_id) for o in orders)
    assert kept_ids(left).where("id <> kept_id").isEmpty()


def test_a_long_chain_is_one_person(spark):
    # Invented customers; each shares an email with one neighbour and a phone with the other.
    rows = [(i * 7 % 40 + 1, f" P{i // 2}@example.org", f"+0 {(i + 1) // 2 + 10}") for i in range(40)] + [(99, " ", None)]
    found = {r.id: r.kept_id for r in kept_ids(spark.createDataFrame(rows, "id long, email string, phone string")).collect()}
    assert found == {i: 1 for i in range(1, 41)}
