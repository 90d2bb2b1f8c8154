"""Filter interactions against running the filters one after another in every order."""

import itertools
import re

import pytest

from headwire.llm import filter_audit

DOCS = "doc_id long, text string, lang string, n long, failed int, part string"
LABELS = "doc_id long, quality int, toxic int"


def texts():
    """Made-up texts that fail every mix of the filters, with odd rows."""
    many = " ".join(f"w{i}" for i in range(120))
    return [(1, many, "x"), (2, many, "y"), (3, many + " $", "x"), (4, "short text", "x"), (5, "SHORT TEXT", "x"), (6, "a a a a", "x"),
            (7, "same " * 150, "y"), (8, "SAME " * 150, "x"), (9, None, None), (10, "", ""), (11, "short text", "y"), (12, many.upper(), "x"),
            (13, many, "x"), (14, "é " * 200 + "#", None), (0, "short text", None), (15, "short text", "x"), (15, "short text", "x"), (0, "short text", "y"),
            (None, "short text", "x"), (None, "new", "x")]


def failures(rows):
    for doc_id, text, _ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {name for name, bad in {
            "A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }.items() if bad}


def plain_version(rows, good, toxic):
    failed, out = list(failures(rows)), {}
    for part in {lang or "" for _, _, lang in rows}:
        here = [(doc_id, f) for (doc_id, _, lang), f in zip(rows, failed) if (lang or "") == part]
        summed = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                summed[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(name in f for _, f in here) - len(gone), sum(f == {name} for _, f in here),
                                                   sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(summed[order[step - 1]])
    return out


def test_every_step_matches_running_the_filters(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, lang, 1, 2, "z") for i, t, lang in rows], DOCS).repartition(4)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(12)] + [(7, None, None), (None, 1, 1)], LABELS)
    got = filter_audit.interactions(filter_audit.failure_counts(docs, labels)).collect()
    want = plain_version(rows, {i for i in range(12) if i % 2}, {i for i in range(12) if i % 3 == 0})
    assert len(got) == len(want) == 3 * 600
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got} == want


def test_weights_are_the_shares_of_orders():
    weights = filter_audit.shapley_weights(3)
    for player in range(3):
        for coalition in range(8):
            orders = [o for o in itertools.permutations(range(3))]
            after = sum(sum(1 << j for j in o[:o.index(player) + 1]) == coalition for o in orders)
            before = sum(sum(1 << j for j in o[:o.index(player)]) == coalition for o in orders)
            assert coalition == 0 or weights[player][coalition] * 6 == after - before


@pytest.mark.parametrize("labelled", [True, False])
def test_empty_tables(spark, labelled):
    docs = spark.createDataFrame([] if labelled else [(1, "a", "x", 1, 2, "z")], DOCS)
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([(1, 1, 1)] if labelled else [], LABELS))
    assert filter_audit.interactions(counts).count() == (0 if labelled else 600)
