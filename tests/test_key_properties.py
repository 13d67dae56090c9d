import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starflow.operators.keys import assign_keys

keys = st.lists(st.text(alphabet="aAbB -_1éü汽", min_size=0, max_size=6), min_size=1, max_size=40,
                unique=True)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(members=keys, base=st.integers(min_value=0, max_value=2 ** 40), parts=st.integers(1, 5))
def test_keys_are_dense_md5_ordered_and_partition_free(spark, members, base, parts):
    df = spark.createDataFrame([(k,) for k in members], "bk string").repartition(parts)
    got = {r.bk: r.key for r in assign_keys(df, "bk", "key", base, digits=1).collect()}
    order = sorted(members, key=lambda k: (hashlib.md5(k.encode("utf-8")).hexdigest(), k))
    assert got == {k: base + i + 1 for i, k in enumerate(order)}
