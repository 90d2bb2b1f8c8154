"""Fill-in-middle texts against a plain version that cuts decoded strings."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from headwire.llm import infilling

SCHEMA = "doc_id long, text string, n int, form string, output string, draw_1 int"
# Made-up texts: several line ends, characters of one to four bytes, and texts that already hold a mark.
TEXTS = ["one\ntwo\nthree", "one\ntwo\n", "\n\n\n", "é\nü€\n𝄞x\r\nlast é", "𝄞𝄞𝄞", "a", "\n", "has <P> inside\nand more", "<S", "<M>", "x<\n>y\n<",
         "", None, "line é\n" * 5000, "z" * 1_200_000 + "\né"]


def plain_version(doc_id, text, unit, percent=100, suffix_first=50):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(20 * k + i, t, 1, "x", "y", 2) for k in range(6) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], rows[3], (None, "no\nid", None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("unit,percent,suffix_first", [("lines", 100, 50), ("characters", 60, 20)])
def test_texts_match_a_plain_version_and_can_be_restored(docs, unit, percent, suffix_first):
    got = infilling.fill_in_middle(docs, unit=unit, percent=percent, suffix_first_percent=suffix_first)
    rows = got.withColumn("text", infilling.restored(F.col("output"), F.col("form"))).collect()
    source = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(((i, t or "") for i, t in source), key=str)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text, unit, percent, suffix_first)


def test_other_marks(docs):
    marks = ("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    got = infilling.fill_in_middle(docs, marks=marks).withColumn("text", infilling.restored(F.col("output"), F.col("form"), marks))
    assert {(r.doc_id, r.text) for r in got.collect()} == {(r.doc_id, r.text or "") for r in docs.collect()}
    with pytest.raises(ValueError):
        infilling.fill_in_middle(docs, marks=("ab", "bc", "x"))


def test_an_empty_table_gives_an_empty_result(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
