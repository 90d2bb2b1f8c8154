"""Silver rules, dedup and bronze quality views, checked against the Python model."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from headwire.plans import lakehouse
from tests import model
from tests.helpers import diff, micros, spark_rows, table

COLS = ["seq", "id", "headline", "source", "timestamp"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def bronze_rows(folder):
    return [(r["seq"], r["id"], r["headline"], r["source"], micros(r["timestamp"])) for r in table(folder, "bronze_news")]


def model_silver(rows):
    best = {}
    for r in rows:
        if model.silver_valid(r[2], r[3], r[4]):
            if r[1] not in best or r[0] < best[r[1]][0]:
                best[r[1]] = r
    return best


def test_split_is_exact(spark, folder):
    rows = bronze_rows(folder)
    valid = spark_rows(lakehouse.filter_valid(spark, folder), COLS)
    invalid = spark_rows(lakehouse.filter_invalid(spark, folder), COLS)
    want_valid = collections.Counter(r for r in rows if model.silver_valid(r[2], r[3], r[4]))
    assert valid == want_valid, diff(valid, want_valid)
    assert valid + invalid == collections.Counter(rows)


def test_silver_job_matches_model_and_is_repeatable(spark, folder):
    best = model_silver(bronze_rows(folder))
    want = collections.Counter(
        (i, s, h, src, t, (model.EPOCH + dt.timedelta(microseconds=t)).date().isoformat())
        for i, (s, _, h, src, t) in best.items())
    cols = ["id", "seq", "headline", "source", "timestamp", "event_date"]
    first = spark_rows(lakehouse.silver_job(spark, folder), cols)
    assert first == want, diff(first, want)
    assert spark_rows(lakehouse.dedup_by_id(spark, folder), cols[:5]) == \
        collections.Counter(k[:5] for k in want.elements())
    assert spark_rows(lakehouse.silver_job(spark, folder), cols) == first


def test_daily_and_hourly_counts(spark, folder):
    volume, hours, tones = collections.Counter(), collections.Counter(), collections.defaultdict(collections.Counter)
    for _, _, headline, source, time in model_silver(bronze_rows(folder)).values():
        at = model.EPOCH + dt.timedelta(microseconds=time)
        day = at.date().isoformat()
        volume[day, source] += 1
        hours[day, at.hour] += 1
        tones[day, source][model.wordlist(headline)[1]] += 1
    assert volume
    assert spark_rows(lakehouse.daily_source_volume(spark, folder), ["event_date", "source", "rows"]) == \
        collections.Counter((*k, n) for k, n in volume.items())
    assert spark_rows(lakehouse.hourly_volume_by_date(spark, folder), ["event_date", "hour", "rows"]) == \
        collections.Counter((*k, n) for k, n in hours.items())
    daily = lakehouse.daily_sentiment_by_source(spark, folder)
    assert spark_rows(daily, ["event_date", "source", "sentiment", "count"]) == \
        collections.Counter((*k, tone, n) for k, c in tones.items() for tone, n in c.items())


def test_silver_date_slice_is_one_partition(spark, sf001):
    rows = spark_rows(lakehouse.silver_date_slice(spark, sf001), ["event_date"])
    assert set(rows) == {("2024-01-15",)}
    counts = {r[0]: r[1] for r in spark_rows(lakehouse.silver_partition_counts(spark, sf001), ["event_date", "rows"])}
    assert sum(rows.values()) == counts["2024-01-15"]


def test_reconcile_and_reasons(spark, folder):
    rows = bronze_rows(folder)
    r = lakehouse.reconcile_layers(spark, folder).first()
    valid = sum(model.silver_valid(x[2], x[3], x[4]) for x in rows)
    assert r.bronze_rows == len(rows) and r.valid_rows == valid
    assert r.quarantined_rows == len(rows) - valid
    assert r.silver_rows == len(model_silver(rows))
    assert r.repeated_rows == len(rows) - len(set(rows))
    reasons = dict(spark_rows(lakehouse.quarantine_reason_counts(spark, folder), ["reason", "rows"]).keys())
    bad = [x for x in rows if not model.silver_valid(x[2], x[3], x[4])]
    want = {"headline_null": sum(x[2] is None for x in bad), "headline_empty": sum(x[2] == "" for x in bad),
            "timestamp_null": sum(x[4] is None for x in bad), "source_null": sum(x[3] is None for x in bad)}
    assert reasons == {k: v for k, v in want.items() if v}


def test_bronze_quality_views(spark, folder):
    rows = bronze_rows(folder)
    by_lower = collections.defaultdict(lambda: [set(), 0])
    by_norm = collections.defaultdict(lambda: [set(), 0])
    by_source = collections.defaultdict(lambda: [0, 0, set()])
    for _, i, _, s, _ in rows:
        if i is not None:
            by_lower[i.lower()][0].add(i)
            by_lower[i.lower()][1] += 1
        if s is not None:
            n = s.strip(" ").lower()
            by_norm[n][0].add(s)
            by_norm[n][1] += 1
        g = by_source[s]
        g[0] += 1
        if i is not None:
            g[1] += 1
            g[2].add(i)
    want = collections.Counter((k, len(v[0]), v[1]) for k, v in by_lower.items() if len(v[0]) > 1)
    got = spark_rows(lakehouse.id_case_collisions(spark, folder), ["lower_id", "spellings", "rows"])
    assert got == want, diff(got, want)
    want = collections.Counter((k, len(v[0]), v[1]) for k, v in by_norm.items() if len(v[0]) > 1)
    got = spark_rows(lakehouse.source_name_variants(spark, folder), ["norm_source", "spellings", "rows"])
    assert got == want, diff(got, want)
    want = collections.Counter((k, a, b, len(c), b - len(c)) for k, (a, b, c) in by_source.items())
    got = spark_rows(lakehouse.source_duplicate_rates(spark, folder),
                     ["source", "rows", "id_rows", "distinct_ids", "surplus_rows"])
    assert got == want, diff(got, want)


def test_silver_sentiment_and_keywords(spark, folder):
    best = model_silver(bronze_rows(folder))
    by_source = collections.Counter((r[3], model.wordlist(r[2])[1]) for r in best.values())
    got = spark_rows(lakehouse.sentiment_by_source(spark, folder), ["source", "sentiment", "count"])
    assert got == collections.Counter((s, l, n) for (s, l), n in by_source.items())
    kw = collections.defaultdict(collections.Counter)
    for r in best.values():
        kw[model.wordlist(r[2])[1]].update(model.tokens(r[2]))
    want = collections.Counter()
    for label, c in kw.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:10]
        for rank, (k, n) in enumerate(ranked, 1):
            want[(label, rank, k, n)] += 1
    got = spark_rows(lakehouse.top_keywords_by_sentiment(spark, folder), ["sentiment", "rank", "keyword", "count"])
    assert got == want, diff(got, want)
    shares = lakehouse.source_sentiment_share(spark, folder).collect()
    for s in shares:
        assert abs(s.net_tone - (s.positive_share - s.negative_share)) < 1e-12


def test_silver_incremental_merge(spark, sf001):
    best = model_silver(bronze_rows(sf001))
    first_new = {}
    msgs = sorted(table(sf001, "topic_messages"), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    for r in msgs:
        i, h, s, t = model.decode(r["value"].decode("utf-8", "replace"))
        if model.silver_valid(h, s, t):
            first_new.setdefault(i, (h, s, micros(t)))
    want = {i: "bronze" for i in best}
    want.update({i: "topic" for i in first_new if i not in best})
    got = lakehouse.silver_incremental_merge(spark, sf001).collect()
    assert {r.id: r.origin for r in got} == want and len(got) == len(want)


def test_silver_merge_rerun_inserts_nothing(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from headwire.operators.events import decode_topic
    from headwire.plans.jobs import merge_into_silver
    silver_path, quarantine_path = str(tmp_path / "silver"), str(tmp_path / "quarantine")
    base = lakehouse.silver(spark, sf001).select(
        "id", "seq", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("broker_time"), "headline", "source", "timestamp", "event_date",
        F.lit("bronze").alias("origin"))
    base.write.partitionBy("event_date").parquet(silver_path)
    spark.read.parquet(f"{sf001}/bronze_news.parquet").limit(0).select(
        "seq", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        "id", "headline", "source", "timestamp").write.parquet(quarantine_path)
    new = decode_topic(spark.read.parquet(f"{sf001}/topic_messages.parquet")).withColumn("seq", F.lit(None).cast("long"))
    order = ["broker_time", "partition", "offset"]
    merge_into_silver(new, silver_path, quarantine_path, order)
    after_one = (spark.read.parquet(silver_path).count(), spark.read.parquet(quarantine_path).count())
    merge_into_silver(new, silver_path, quarantine_path, order)
    after_two = (spark.read.parquet(silver_path).count(), spark.read.parquet(quarantine_path).count())
    assert after_one == after_two and after_one[0] > base.count() and after_one[1] > 0


TICKER = __import__("re").compile(r"^ *(?:(?i:watch|breaking|exclusive): *|(?i:update) [0-9]+-)?([A-Z]{1,6})(?:[ :]|$)")


def test_ticker_sentiment(spark, folder):
    best = model_silver(bronze_rows(folder))
    per = collections.defaultdict(collections.Counter)
    for r in best.values():
        m = TICKER.match(r[2])
        if m:
            per[m.group(1)][model.wordlist(r[2])[1]] += 1
    got = {r.ticker: (r.mentions, r.positive, r.negative) for r in lakehouse.ticker_sentiment(spark, folder).collect()}
    assert got == {t: (sum(c.values()), c["positive"], c["negative"]) for t, c in per.items()}
    assert len(got) > 10


def test_leading_ticker_forms(spark):
    from headwire.functions import leading_ticker
    # Made-up headlines in the wire's usual shapes.
    cases = {"WATCH: HZZFL slumps on margin squeeze": "HZZFL", "UPDATE 2-EMCA moves listing": "EMCA",
             "Exclusive: ZN completes office relocation": "ZN", "  BL holds investor day ": "BL",
             "breaking: AK raises guidance": "AK", "İstanbul Gida moves listing": None, "": None,
             "HZZFL REPORTS STRONG GROWTH": "HZZFL", "Café Nová signs deal": None}
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r.h: r.t for r in df.select("h", leading_ticker(F.col("h")).alias("t")).collect()}
    assert got == cases
