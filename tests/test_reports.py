"""Archive reports, checked against the Python model."""

import collections

import pytest

from headwire.plans import archive_reports as ar
from tests import model
from tests.helpers import diff, micros, spark_rows, table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def events(folder):
    out = []
    for r in table(folder, "archive_lines"):
        if not model.is_blank(r["line"]):
            i, h, s, t = model.decode(r["line"])
            out.append((r["line_no"], i, h, s, t))
    return out


def codepoints(s):
    return s.encode("utf-32-be")


def test_source_and_hour_reports(spark, folder):
    ev = events(folder)
    counts = collections.Counter(e[3] for e in ev)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, codepoints(kv[0] or "")))
    want = collections.Counter((s, n, i) for i, (s, n) in enumerate(ranked, 1))
    got = spark_rows(ar.events_per_source(spark, folder), ["source", "count", "rank"])
    assert got == want, diff(got, want)
    hours = collections.Counter(e[4].hour if e[4] else None for e in ev)
    got = spark_rows(ar.events_per_hour(spark, folder), ["hour", "count"])
    assert got == collections.Counter(hours.items())
    assert sum(hours.values()) == len(ev)


def test_duplicates_and_keywords(spark, folder):
    ev = events(folder)
    ids = collections.Counter(e[1] for e in ev)
    dups = {k: v for k, v in ids.items() if v > 1}
    assert spark_rows(ar.duplicate_ids(spark, folder), ["id", "count"]) == collections.Counter(dups.items())
    assert ar.duplicate_id_count(spark, folder).first().duplicate_ids == len(dups)
    toks = collections.Counter()
    want_tokens = collections.Counter()
    for e in ev:
        if e[2] is not None:
            for p, t in enumerate(model.tokens(e[2])):
                toks[t] += 1
                want_tokens[(e[0], p, t)] += 1
    got = spark_rows(ar.tokenize_headlines(spark, folder), ["line_no", "position", "keyword"])
    assert got == want_tokens, diff(got, want_tokens)
    assert spark_rows(ar.keyword_counts(spark, folder), ["keyword", "count"]) == collections.Counter(toks.items())
    top = sorted(toks.items(), key=lambda kv: (-kv[1], codepoints(kv[0])))[:10]
    want = collections.Counter((k, n, i) for i, (k, n) in enumerate(top, 1))
    assert spark_rows(ar.top_keywords(spark, folder), ["keyword", "count", "rank"]) == want
    by_src = collections.Counter()
    for e in ev:
        if e[2] is not None:
            for t in model.tokens(e[2]):
                by_src[(e[3], t)] += 1
    got = spark_rows(ar.keyword_counts_by_source(spark, folder), ["source", "keyword", "count"])
    assert got == collections.Counter((s, k, n) for (s, k), n in by_src.items())


def test_report_job_holds_all_reports(spark, folder):
    got = spark_rows(ar.report_job(spark, folder), ["report", "rank", "item", "count"])
    src = spark_rows(ar.events_per_source(spark, folder), ["source", "count", "rank"])
    assert collections.Counter(("sources", r, s, n) for s, n, r in src.elements()) == \
        collections.Counter(k for k in got.elements() if k[0] == "sources")
    hours = sorted(spark_rows(ar.events_per_hour(spark, folder), ["hour", "count"]),
                   key=lambda kv: (kv[0] is not None, kv[0] or 0))
    assert [k[2:] for k in sorted((k for k in got if k[0] == "hours"), key=lambda k: k[1])] == \
        [(None if h is None else str(h), n) for h, n in hours]
    assert [k for k in got if k[0] == "duplicate_ids"] == \
        [("duplicate_ids", 1, None, ar.duplicate_id_count(spark, folder).first().duplicate_ids)]
    assert sorted(k[1] for k in got if k[0] == "keywords") == list(range(1, 11))


def test_preview_is_first_twenty_lines(spark, folder):
    ev = sorted(events(folder))[:20]
    got = spark_rows(ar.preview_rows(spark, folder), ["line_no", "id", "headline", "source", "timestamp"])
    assert got == collections.Counter((a, b, c, d, micros(t)) for a, b, c, d, t in ev)
