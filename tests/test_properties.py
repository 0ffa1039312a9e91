"""Properties over generated rows: merges, size classes and pricing."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bottega.operators import shipping as S
from bottega.operators.merge import insert_missing, upsert

FEW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, values), max_size=10)


def _df(spark, data):
    return spark.createDataFrame(data, "k long, v string")


@FEW
@given(target=rows, source=st.dictionaries(st.integers(min_value=0, max_value=6), values, max_size=6))
def test_upsert_twice_equals_once_for_unique_keys(spark, target, source):
    unique_target = list({k: v for k, v in target if k is not None}.items())
    t = _df(spark, unique_target)
    s = _df(spark, list(source.items()))
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


@FEW
@given(live=rows, history=rows)
def test_backfill_keeps_every_live_row_unchanged(spark, live, history):
    merged = Counter(tuple(r) for r in insert_missing(_df(spark, live), _df(spark, history), ["k"]).collect())
    assert not (Counter(live) - merged)
    live_keys = {k for k, _ in live if k is not None}
    added = merged - Counter(live)
    assert all(k is None or k not in live_keys for k, _ in added.elements())


sides = st.floats(min_value=0.5, max_value=150, allow_nan=False).map(lambda x: round(x, 1))


@FEW
@given(a=sides, b=sides, c=sides, grams=st.integers(min_value=0, max_value=40000),
       table=st.sampled_from(["A", "B", "a", " "]))
def test_class_ignores_side_order_and_pricing_keeps_rows(spark, a, b, c, grams, table):
    def text(x: float) -> str:
        return str(x).replace(".", ",")
    orders = [(a, b, c), (c, a, b), (b, c, a)]
    items = spark.createDataFrame(
        [(i, table, f"{text(x)} x {text(y)} x {text(z)}", (str(grams), None)) for i, (x, y, z) in enumerate(orders)],
        "row_no int, TABELLA string, DIMENSIONI string, PESO struct<text string, num double>")
    classified = S.classify_size(S.billable_weight(S.parcels(items)))
    assert len({r.CLASSE for r in classified.collect()}) == 1
    rates = spark.createDataFrame([("IT", "A", "Busta leggera", 100, 2.0, None)],
                                  "market string, tabella string, classe string, band_g long, price double, "
                                  "increment double")
    priced = S.fee_columns(classified, S.market_bands(rates))
    assert priced.count() == classified.count() == 3
