"""Gateway contract, verdicts and counters, checked against the Python model."""

import collections
import datetime as dt
import json

import pytest

from headwire.plans import gateway
from tests import model
from tests.helpers import day_of, diff, micros, spark_rows, table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_validate_and_rejections(spark, folder):
    reqs = table(folder, "ingest_requests")
    got_valid = spark_rows(gateway.validate_contract(spark, folder), ["request_seq", "valid"])
    want_valid = collections.Counter((r["request_seq"], not model.errors(r["body"])) for r in reqs)
    assert got_valid == want_valid, diff(got_valid, want_valid)
    got = spark_rows(gateway.rejection_details(spark, folder), ["request_seq", "field", "code"])
    want = collections.Counter((r["request_seq"], f, c) for r in reqs for f, c in model.errors(r["body"]))
    assert got == want, diff(got, want)


def test_canonical_ids_and_times(spark, folder):
    reqs = table(folder, "ingest_requests")
    want_ids, want_times = collections.Counter(), collections.Counter()
    for r in reqs:
        o, _ = model.load_object(r["body"])
        if o is None:
            continue
        if isinstance(o.get("id"), str):
            want_ids[(r["request_seq"], o["id"], model.canonical(o["id"]))] += 1
        ts = o.get("timestamp")
        if isinstance(ts, str):
            want_times[(r["request_seq"], ts, micros(model.parse_time(ts)))] += 1
        elif isinstance(ts, (int, float)) and not isinstance(ts, bool):
            want_times[(r["request_seq"], str(ts), micros(model.epoch_time(model.Decimal(str(ts)))))] += 1
    got_ids = spark_rows(gateway.canonical_ids(spark, folder), ["request_seq", "raw_id", "canonical_id"])
    assert got_ids == want_ids, diff(got_ids, want_ids)
    got_times = spark_rows(gateway.parse_event_times(spark, folder), ["request_seq", "raw_time", "event_time"])
    assert got_times == want_times, diff(got_times, want_times)


def test_verdicts_and_metrics(spark, folder):
    reqs = table(folder, "ingest_requests")
    seen = [r["id"] for r in table(folder, "seen_ids")]
    want_map = model.verdicts([(r["request_seq"], r["body"]) for r in reqs], seen)
    want = collections.Counter((s, i, v) for s, (i, v) in want_map.items())
    got = spark_rows(gateway.ingest_verdicts(spark, folder), ["request_seq", "id", "verdict"])
    assert got == want, diff(got, want)
    m = gateway.ingest_metrics(spark, folder).first()
    c = collections.Counter(v for _, v in want_map.values())
    assert (m.total_requests, m.accepted_events, m.rejected_events, m.duplicate_events) == \
        (len(reqs), c["accepted"], c["rejected"], c["duplicate"])


def test_normalize_events(spark, folder):
    want = collections.Counter()
    for r in table(folder, "ingest_requests"):
        if not model.errors(r["body"]):
            i, h, s, t = model.event_of(r["body"])
            want[(r["request_seq"], i, h, s, micros(t))] += 1
    got = spark_rows(gateway.normalize_events(spark, folder), ["request_seq", "id", "headline", "source", "timestamp"])
    assert got == want, diff(got, want)


def test_ingest_job_round_trips_through_topic(spark, sf001):
    published = spark_rows(gateway.ingest_job(spark, sf001), ["request_seq", "id", "headline", "source", "timestamp"])
    accepted = {s for s, (_, v) in model.verdicts(
        [(r["request_seq"], r["body"]) for r in table(sf001, "ingest_requests")],
        [r["id"] for r in table(sf001, "seen_ids")]).items() if v == "accepted"}
    normal = spark_rows(gateway.normalize_events(spark, sf001), ["request_seq", "id", "headline", "source", "timestamp"])
    want = collections.Counter({k: v for k, v in normal.items() if k[0] in accepted})
    assert published == want, diff(published, want)


def test_stream_gateway_equals_one_batch(spark, sf001):
    once = spark_rows(gateway.ingest_verdicts(spark, sf001), ["request_seq", "id", "verdict"])
    resumed = spark_rows(gateway.ingest_job_resume(spark, sf001), ["request_seq", "id", "verdict"])
    assert resumed == once, diff(resumed, once)


def test_seen_ids_merge_is_idempotent(spark, sf001):
    merged = gateway.seen_ids_merge(spark, sf001)
    n_seen = len(table(sf001, "seen_ids"))
    accepted = gateway.ingest_metrics(spark, sf001).first().accepted_events
    assert merged.count() == n_seen + accepted
    assert merged.select("id").distinct().count() == merged.count()


def test_hourly_counters_retries_and_codes(spark, folder):
    reqs = table(folder, "ingest_requests")
    seen = [r["id"] for r in table(folder, "seen_ids")]
    verdict = model.verdicts([(r["request_seq"], r["body"]) for r in reqs], seen)
    hours = collections.defaultdict(collections.Counter)
    for r in reqs:
        h = micros(r["received_at"]) // 3_600_000_000 * 3_600_000_000
        hours[h][verdict[r["request_seq"]][1]] += 1
    want = collections.Counter((h, sum(c.values()), c["accepted"], c["rejected"], c["duplicate"])
                               for h, c in hours.items())
    got = spark_rows(gateway.ingest_metrics_by_hour(spark, folder),
                     ["hour_start", "total_requests", "accepted_events", "rejected_events", "duplicate_events"])
    assert got == want, diff(got, want)

    groups = collections.defaultdict(list)
    for r in reqs:
        if not model.errors(r["body"]):
            i, h, s, t = model.event_of(r["body"])
            groups[i].append((r["request_seq"], (h, s, micros(t))))
    want = collections.Counter((i, len(v), len({c for _, c in v}), min(s for s, _ in v))
                               for i, v in groups.items() if len(v) >= 2)
    got = spark_rows(gateway.retry_ids(spark, folder), ["id", "requests", "versions", "first_seq"])
    assert got == want, diff(got, want)

    codes = collections.Counter(fc for r in reqs for fc in model.errors(r["body"]))
    got = spark_rows(gateway.rejection_code_counts(spark, folder), ["field", "code", "requests"])
    assert got == collections.Counter((f, c, n) for (f, c), n in codes.items())


def test_source_rejection_rates(spark, folder):
    reqs = table(folder, "ingest_requests")
    verdict = model.verdicts([(r["request_seq"], r["body"]) for r in reqs], [r["id"] for r in table(folder, "seen_ids")])
    per = collections.defaultdict(collections.Counter)
    for r in reqs:
        o, _ = model.load_object(r["body"])
        src = o.get("source") if o is not None and isinstance(o.get("source"), str) else None
        per[src][verdict[r["request_seq"]][1]] += 1
    rows = gateway.source_rejection_rates(spark, folder).collect()
    got = {r.source: (r.total_requests, r.accepted_events, r.rejected_events, r.duplicate_events) for r in rows}
    assert got == {s: (sum(c.values()), c["accepted"], c["rejected"], c["duplicate"]) for s, c in per.items()}
    assert all(abs(r.rejected_share - r.rejected_events / r.total_requests) < 1e-12 for r in rows)


def test_gateway_job_outputs_and_counters(spark, sf001):
    from headwire.plans import jobs
    state = gateway.run_ingest(spark, sf001)
    out = jobs.ingest_outputs(spark, state)
    m = gateway.ingest_metrics(spark, sf001).first()
    c = out["metrics"].first()
    assert (c.total_requests, c.accepted_events, c.rejected_events, c.duplicate_events) == \
        (m.total_requests, m.accepted_events, m.rejected_events, m.duplicate_events)
    assert out["rejections"].select("request_seq").distinct().count() == m.rejected_events
    assert out["topic"].count() == m.accepted_events
    seen_after = jobs.read_seen_ids(spark, f"{state}/seen_ids")
    assert seen_after.count() == len(table(sf001, "seen_ids")) + m.accepted_events


def test_later_runs_keep_and_respect_earlier_ones(spark, folder):
    from headwire.plans import jobs
    log = spark.read.parquet(f"{folder}/ingest_requests.parquet")
    state = gateway.run_ingest_in_two(spark, folder, 0.4)
    cut = spark.read.parquet(f"{state}/verdicts").where("run = 'stream'").selectExpr("max(request_seq)").first()[0]
    verdict = model.verdicts([(r["request_seq"], r["body"]) for r in table(folder, "ingest_requests")],
                             [r["id"] for r in table(folder, "seen_ids")])
    accepted = {s for s, (_, v) in verdict.items() if v == "accepted"}

    def check():
        out = jobs.ingest_outputs(spark, state)
        assert spark_rows(out["verdicts"], ["request_seq", "id", "verdict"]) == collections.Counter(
            (s, i, v) for s, (i, v) in verdict.items())
        assert sorted(r.offset for r in out["topic"].select("offset").collect()) == sorted(accepted)
        assert tuple(out["metrics"].first()) == tuple(gateway.ingest_metrics(spark, folder).first())
        seen_after = jobs.read_seen_ids(spark, f"{state}/seen_ids")
        assert seen_after.count() == len(table(folder, "seen_ids")) + len(accepted)

    check()
    jobs.ingest_job(log.where(log.request_seq > cut), f"{state}/seen_ids", state, run="batch")  # a retry
    check()


def test_batch_without_requests_counts_zero(spark, sf001, tmp_path):
    from headwire.plans import jobs
    jobs.start_seen_ids(spark.read.parquet(f"{sf001}/seen_ids.parquet"), f"{tmp_path}/seen")
    none = spark.read.parquet(f"{sf001}/ingest_requests.parquet").where("request_seq < 0")
    for requests in (none, none.limit(0)):
        jobs.ingest_job(requests, f"{tmp_path}/seen", f"{tmp_path}/state", run="idle")
        assert tuple(jobs.gateway_counters(spark, f"{tmp_path}/state").first()) == (0, 0, 0, 0)


def accepted_events(folder):
    """The canonical event of every accepted request, by the Python model."""
    reqs = {r["request_seq"]: r["body"] for r in table(folder, "ingest_requests")}
    verdict = model.verdicts(list(reqs.items()), [r["id"] for r in table(folder, "seen_ids")])
    return {seq: model.event_of(reqs[seq]) for seq, (_, v) in verdict.items() if v == "accepted"}


def test_published_messages_are_plain_json(spark, folder):
    want = accepted_events(folder)
    got = gateway.topic_publish(spark, folder).collect()
    assert want and sorted(r.request_seq for r in got) == sorted(want) and all(r.key is None for r in got)
    for r in got:
        i, headline, source, time = want[r.request_seq]
        at = time.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        assert json.loads(r.value.decode("utf-8")) == {"id": i, "headline": headline, "source": source, "timestamp": at}


def test_every_accepted_request_reaches_silver(spark, folder):
    want = collections.Counter((i, h, s, micros(t), day_of(micros(t))) for i, h, s, t in accepted_events(folder).values())
    got = spark_rows(gateway.gateway_to_silver(spark, folder), ["id", "headline", "source", "timestamp", "event_date"])
    assert got == want, diff(got, want)
