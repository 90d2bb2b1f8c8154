"""Laws that must hold for any input: round trips, idempotence, exact splits."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headwire.functions import encode_event
from headwire.operators.events import decode_topic
from headwire.operators.quality import dedup_by_id, filter_invalid, filter_valid

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Any text without surrogates (UTF-8 cannot carry them), including control
# characters, non-ASCII letters, emoji and long strings.
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300)
instants = st.integers(min_value=0, max_value=4_102_444_800_000_000)  # 1970 to 2100, in microseconds


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(texts, texts, texts, instants), min_size=1, max_size=40))
def test_encode_then_decode_returns_the_event(spark, rows):
    df = spark.createDataFrame(
        [(i, r[0], r[1], r[2], EPOCH + dt.timedelta(microseconds=r[3])) for i, r in enumerate(rows)],
        "offset long, id string, headline string, source string, ts timestamp")
    tz = spark.conf.get("spark.sql.session.timeZone")
    messages = df.select(F.lit(0).alias("partition"), "offset", F.col("ts").alias("timestamp"),
                         encode_event(F.col("id"), F.col("headline"), F.col("source"), F.col("ts"), tz).alias("value"))
    back = decode_topic(messages).select("offset", "id", "headline", "source", F.unix_micros("timestamp").alias("t"))
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted((i, r[0], r[1], r[2], r[3]) for i, r in enumerate(rows))


events = st.lists(st.tuples(
    st.integers(0, 30),
    st.one_of(st.none(), st.sampled_from(["a", "A", "b", " a", ""])),
    st.one_of(st.none(), st.sampled_from(["", " ", "x rallies", "\t"])),
    st.one_of(st.none(), st.sampled_from(["", "wire", "WIRE "])),
    st.one_of(st.none(), st.integers(0, 10**15))), max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=events)
def test_split_is_exact_and_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(
        [(s, i, h, src, None if t is None else EPOCH + dt.timedelta(microseconds=t)) for s, i, h, src, t in rows],
        "seq long, id string, headline string, source string, timestamp timestamp")
    cols = ["seq", "id", "headline", "source", "timestamp"]
    valid = sorted(map(tuple, filter_valid(df).select(*cols).collect()), key=repr)
    invalid = sorted(map(tuple, filter_invalid(df).select(*cols).collect()), key=repr)
    assert sorted(valid + invalid, key=repr) == sorted(map(tuple, df.collect()), key=repr)
    once = dedup_by_id(df).select(*cols)
    twice = dedup_by_id(once).select(*cols)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    ids = [r.id for r in once.collect()]
    assert len(ids) == len(set(ids))


def test_results_do_not_depend_on_partitioning(spark, odd):
    from headwire.plans import archive_reports, topic
    from tests.helpers import spark_rows
    queries = [(archive_reports.events_per_source, ["source", "count", "rank"]),
               (topic.late_rows, ["partition", "offset", "source", "timestamp", "lateness_seconds"]),
               (archive_reports.report_job, ["report", "rank", "item", "count"])]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for n in ("1", "3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([spark_rows(q(spark, odd), cols) for q, cols in queries])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1] == results[2]


# Made-up member values covering each JSON type and each accepted or rejected spelling.
member_values = st.one_of(
    st.none(), st.booleans(), st.integers(-10**14, 10**14), st.just([1]), st.just({"k": 1}),
    st.sampled_from(["", " ", "\t ", "x", "ALFA rallies", "abc", "2024", "1705507751", "1705507751292",
                     "2024-01-01T10:00:00Z", "2024-01-01T10:00:00.5-05:00", "2024-02-30T00:00:00Z",
                     "2024-01-01 10:00:00", "aaaaaaaa-0000-4000-8000-000000000001",
                     "AAAAAAAA-0000-4000-8000-000000000001", "{aaaaaaaa-0000-4000-8000-000000000001}",
                     "urn:uuid:aaaaaaaa-0000-4000-8000-000000000001", "aaaaaaaa000040008000000000000001",
                     "aaaaaaaa_0000_4000_8000_000000000001"]))
bodies = st.tuples(
    st.dictionaries(st.sampled_from(["id", "headline", "source", "timestamp", "extra"]), member_values),
    st.sampled_from(["plain", "repeat", "cut", "array"]))


def _render(members, shape):
    import json
    text = json.dumps(members, separators=(",", ":"))
    if shape == "repeat" and members:
        key = next(iter(members))
        text = text[:-1] + f',"{key}":"again"}}'
    elif shape == "cut":
        text = text[: len(text) // 2]
    elif shape == "array":
        text = f"[{text}]"
    return text


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(bodies, min_size=1, max_size=60))
def test_contract_matches_model_on_generated_bodies(spark, rows):
    from headwire.operators.contract import rejection_details, validate_contract
    from tests import model
    texts = [_render(m, shape) for m, shape in rows]
    df = spark.createDataFrame([(i, EPOCH, t) for i, t in enumerate(texts)],
                               "request_seq long, received_at timestamp, body string")
    got_valid = {r.request_seq: r.valid for r in validate_contract(df).collect()}
    assert got_valid == {i: not model.errors(t) for i, t in enumerate(texts)}
    got = sorted((r.request_seq, r.field, r.code) for r in rejection_details(df).collect())
    assert got == sorted((i, f, c) for i, t in enumerate(texts) for f, c in model.errors(t))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(bodies, min_size=1, max_size=60))
def test_lenient_decode_matches_model_on_generated_payloads(spark, rows):
    from tests import model
    from tests.helpers import micros
    texts = [_render(m, shape) for m, shape in rows]
    msgs = spark.createDataFrame([(0, i, EPOCH, t.encode()) for i, t in enumerate(texts)],
                                 "partition int, offset long, timestamp timestamp, value binary")
    got = sorted(tuple(r) for r in decode_topic(msgs).select(
        "offset", "id", "headline", "source", F.unix_micros("timestamp")).collect())
    want = []
    for i, t in enumerate(texts):
        d = model.decode(t)
        want.append((i, d[0], d[1], d[2], micros(d[3])))
    assert got == sorted(want)
