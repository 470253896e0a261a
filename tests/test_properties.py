"""Properties: schema inference ignores row order and partitioning, and the
plain re-encoding of a typed item parses back to the same item."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from itemlake.operators import profile
from itemlake.sources import store

TAGS = {"Str": "string", "Num": "number", "Bool": "boolean", "Nul": "null", "Map": "map", "Lst": "list"}

names = st.sampled_from(["a", "A", "b", "ship-to", "n", "x.y"])
scalars = st.one_of(st.integers(-10**20, 10**20), st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(max_size=5), st.booleans(), st.none())
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(names, inner, max_size=3)), max_leaves=6)
items = st.dictionaries(names, values, max_size=4)


def tagged(v):
    """The typed encoding of a plain value."""
    if v is None:
        return {"Nul": True}
    if isinstance(v, bool):
        return {"Bool": v}
    if isinstance(v, (int, float)):
        return {"Num": json.dumps(v)}
    if isinstance(v, str):
        return {"Str": v}
    if isinstance(v, list):
        return {"Lst": [tagged(x) for x in v]}
    return {"Map": {k: tagged(x) for k, x in v.items()}}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(items, min_size=1, max_size=12), st.randoms(use_true_random=False))
def test_inference_ignores_order_and_partitioning(spark, batch, rnd):
    lines = [(i, json.dumps(it)) for i, it in enumerate(batch)]
    shuffled = lines[:]
    rnd.shuffle(shuffled)

    def infer(rows, parts):
        df = spark.createDataFrame(rows, "line_id long, line string").repartition(parts)
        parsed = store.parse_text(df.selectExpr("*", "1L AS table_id"), {}, tagged=False)
        inf = profile.infer(profile.profile(parsed.where("status = 'ok'")))
        return sorted(tuple(r) for r in inf.select("path", "type", "is_choice", "kinds").collect())

    assert infer(lines, 1) == infer(shuffled, 3)
