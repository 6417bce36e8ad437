"""Property tests: the Spark operators against small Python models of the same rules."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.text import tokens
from logweave.functions.times import parse_time
from logweave.operators.shards import global_group_ids, shard_group_ids

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))

# Characters that make parsing interesting: ASCII and non-ASCII digits (one outside the Basic
# Multilingual Plane), signs, white space and letters.
ALPHABET = "0123456789+-. \t\r\nexa٠٣９०" + "\U0001d7ce"


def model_parse(s: str | None) -> int | None:
    """A valid time: optional sign, then BMP decimal digits only, within 32 bits."""
    if s is None or not s:
        return None
    sign, body = (s[0], s[1:]) if s[0] in "+-" else ("", s)
    if not body or not all(ord(c) < 0x10000 and unicodedata.category(c) == "Nd" for c in body):
        return None
    value = int(("-" if sign == "-" else "") + "".join(str(unicodedata.digit(c)) for c in body))
    return value if -(2**31) <= value < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12), st.integers(-(2**32), 2**32).map(str)), min_size=1, max_size=60))
def test_parse_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", parse_time("value").alias("t")).collect()}
    assert got == {i: model_parse(v) for i, v in enumerate(values)}


def model_tokens(s: str | None) -> list[str]:
    if s is None:
        return []
    out, cur = [], ""
    for ch in s:
        if ch in " \t\n\r\f":
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + ([cur] if cur else [])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab,A \t\n\r\f\x0b\xa0　", max_size=15)), min_size=1, max_size=40))
def test_tokens_match_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: list(r.w) if r.w is not None else [] for r in df.select("i", tokens("value").alias("w")).collect()}
    assert got == {i: model_tokens(v) for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(st.integers(-50, 50) | st.sampled_from([2**31 - 1, -(2**31)]), min_size=1, max_size=80))
def test_group_ids_match_brute_force(spark, times):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "line_id long, t int").repartition(3)
    distinct = sorted(set(times))
    glob = {r.line_id: r.group_id for r in global_group_ids(df).collect()}
    assert glob == {i: distinct.index(t) + 1 for i, t in enumerate(times)}
    shard = lambda t: (t & 0x7FFFFFFF) % 4
    sizes = {s: sum(1 for t in times if shard(t) == s) for s in range(4)}
    start = {s: 1 + sum(sizes[x] for x in range(s)) for s in range(4)}
    want = {}
    for i, t in enumerate(times):
        in_shard = sorted({u for u in times if shard(u) == shard(t)})
        want[i] = start[shard(t)] + in_shard.index(t)
    got = {r.line_id: r.group_id for r in shard_group_ids(df).collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.integers(0, 30), min_size=1, max_size=60), st.integers(1, 7))
def test_results_ignore_partitioning(spark, times, parts):
    from logweave.plans.timeline import cumulative_report

    df = spark.createDataFrame([(t,) for t in times], "t int")
    a = cumulative_report(df)
    b = cumulative_report(df.repartition(parts, F.rand(parts)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@SETTINGS
@given(
    st.lists(st.integers(-5, 5), min_size=1, max_size=60),
    st.lists(st.integers(-5, 5), min_size=0, max_size=60),
)
def test_compare_by_position_matches_model(spark, actual, expected):
    from logweave.operators.ordering import compare_by_position

    a = spark.createDataFrame([(i, v) for i, v in enumerate(actual)], "id long, v int")
    e = spark.createDataFrame([(i, v) for i, v in enumerate(expected)] or [], "id long, v int")
    got = sorted(map(tuple, compare_by_position(a, e, "v", ["v", "id"], ["v", "id"]).collect()), key=str)
    sa, se = sorted(actual), sorted(expected)
    want = []
    for p in range(max(len(sa), len(se))):
        x = sa[p] if p < len(sa) else None
        y = se[p] if p < len(se) else None
        if x != y:
            want.append((p + 1, x, y))
    assert got == sorted(want, key=str)


@SETTINGS
@given(st.lists(st.integers(0, 2**20), min_size=1, max_size=80, unique=True), st.integers(0, 20))
def test_running_totals_match_model(spark, keys, bits):
    from logweave.operators.prefix import ordered_prefix

    rows = [(k, (k * 7) % 5) for k in keys]
    df = spark.createDataFrame(rows, "k long, w long")
    got = {
        r.k: (r.rank_before, r.running)
        for r in ordered_prefix(df, [F.col("k")], F.shiftright("k", bits), weight="w").collect()
    }
    ordered = sorted(rows)
    want, total = {}, 0
    for i, (k, w) in enumerate(ordered):
        total += w
        want[k] = (i, total)
    assert got == want


@SETTINGS
@given(st.lists(st.sampled_from([1, 1, 1, 1, 2, 3, 4, 5, 6, 7]), min_size=1, max_size=120), st.integers(1, 8))
def test_salted_lookup_matches_plain_join(spark, keys, max_hot):
    from logweave.operators.lookup import lookup_by_key

    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k int")
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).withColumn("v", F.col("k") * 10)
    got = sorted(map(tuple, lookup_by_key(rows, table, "k", "n", max_hot=max_hot).select("id", "k", "v").collect()))
    assert got == sorted((i, k, k * 10) for i, k in enumerate(keys))
