"""Properties of the dedup and the loaders, checked on generated small frames."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.dedup import dedup_by_key

ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.integers(0, 3),
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
        # -0.0 and 0.0 tie in Spark's ordering but print differently; keep one zero.
        st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32).map(lambda x: x + 0.0)),
    ),
    max_size=30,
)
SCHEMA = "vendor long, pickup long, dropoff long, flag string, amount double"


def brute_force(rows):
    """The first row per key by dropoff (NULLs last), then the other columns (NULLs first)."""
    def part(v):
        if v is None:
            return (0, 0)
        if isinstance(v, float) and v != v:
            return (2, 0)
        return (1, v)

    best = {}
    for r in rows:
        order = (r[2] is None, r[2] or 0, part(r[3]), part(r[4]))
        key = (r[0], r[1])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return sorted((_norm(r) for _, r in best.values()), key=repr)


def _norm(r):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in r)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 4))
def test_dedup_matches_brute_force_and_is_idempotent(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    once = dedup_by_key(df, ["vendor", "pickup"], ["dropoff"])
    got = sorted((_norm(tuple(r)) for r in once.collect()), key=repr)
    assert got == brute_force(rows)
    twice = dedup_by_key(once, ["vendor", "pickup"], ["dropoff"])
    assert sorted((_norm(tuple(r)) for r in twice.collect()), key=repr) == got


def test_hot_key_collapses_before_the_shuffle(spark):
    """A key holding a third of the rows still yields one row, its earliest dropoff."""
    # Made-up trips: every third row shares vendor 1 and pickup 0.
    rows = [(1, 0 if i % 3 == 0 else i, i, "x", 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    out = dedup_by_key(df, ["vendor", "pickup"], ["dropoff"])
    hot = out.where("pickup = 0").collect()
    assert len(hot) == 1 and hot[0].dropoff == 0
    assert out.count() == 1 + sum(1 for i in range(3000) if i % 3 != 0)
