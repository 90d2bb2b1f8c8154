"""Finding passages of benchmark items in documents with Wu-Manber search over words.

All windows of one length are searched together.  The last two words of a
position tell how far the search may skip ahead: as far as these two words
stand from the end of any window, or a whole window when they are in none.
Only where they end a window are the windows with that ending compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.llm.store import written

WINDOW = 13
#: Characters of benchmark text that are searched for in one pass.
BLOCK_CHARS = 4_000_000

_BYTES = np.arange(256)
_INSIDE = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
_TO_SPACE = bytes(np.where(_INSIDE, _BYTES, 32).astype(np.uint8))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE).split()


class Windows:
    """The windows of one length, with their skip table."""

    def __init__(self, length: int):
        self.length, self.tail = length, min(2, length)
        self.skip: dict[bytes, int] = {}
        self.items: dict[bytes, tuple[str] | set[str]] = {}

    def add(self, window: list[bytes], items: tuple[str]) -> None:
        """Add a window of one item; windows of that item alone share its ``items``."""
        text = b" ".join(window)
        known = self.items.setdefault(text, items)
        if isinstance(known, set):
            known.update(items)
        elif known is not items:
            self.items[text] = {*known, *items}
        for end in range(self.tail, self.length + 1):
            block = b" ".join(window[end - self.tail:end])
            self.skip[block] = min(self.skip.get(block, self.length), self.length - end)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[str] | set[str]]]:
        """Start and items of every window that occurs in ``words``."""
        end, tail, length, skip, most = self.length, self.tail, self.length, self.skip, self.length - self.tail + 1
        while end <= len(words):
            ahead = skip.get(b" ".join(words[end - tail:end]), most)
            if not ahead:
                if found := self.items.get(b" ".join(words[end - length:end])):
                    yield end - length, found
                ahead = 1
            end += ahead


def search_tables(items: list[tuple[str, str | None]]) -> list[Windows]:
    """Windows of 13 consecutive words of each item, or all its words where it has fewer; by length."""
    tables: dict[int, Windows] = {}
    for item, text in items:
        words = plain_words(text)
        length, names = min(WINDOW, len(words)), (item,)
        for at in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, Windows(length)).add(words[at:at + length], names)
    return list(tables.values())


_SCHEMA = "doc_id long, text_key long, n_words long, hits array<int>, items array<string>"


def _searcher(items: list[tuple[str, str | None]]):
    def run(batches):
        tables = search_tables(items)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for text in part.column("text"):
                    words = plain_words(text.as_py())
                    hits, found = set(), set()
                    for table in tables:
                        for start, names in table.find(words):
                            hits.update(range(start, start + table.length))
                            found.update(names)
                    rows.append((len(words), sorted(hits), sorted(found)))
                n, hits, found = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(n, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                     pa.array(found, pa.list_(pa.string()))], names=["doc_id", "text_key", "n_words", "hits", "items"])
    return run


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, each small enough to be sent to every task."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` are the ids (as text) of the items whose windows occur, and
    ``contaminated`` holds when at least a twentieth of the words are hit.

    NULL and empty texts have no words and are never contaminated.  An item
    without words is never found; an item without id counts under the empty
    id.  Repeated rows are judged alike.  An empty benchmark finds nothing.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = None
    for items in benchmark_blocks(benchmark):
        part = texts.mapInArrow(_searcher(items), _SCHEMA)
        if found is None:
            found = part
        else:
            key = ["doc_id", "text_key"]
            more = (part.where(F.size("hits") > 0).dropDuplicates(key)
                    .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), F.col("hits").alias("_hits"), F.col("items").alias("_items")))
            found = found.join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text")), "left").select(
                *key, "n_words", F.array_union("hits", F.coalesce("_hits", F.array().cast("array<int>"))).alias("hits"),
                F.array_union("items", F.coalesce("_items", F.array().cast("array<string>"))).alias("items"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), F.array_sort("items").alias("items"),
                        ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that aren't contaminated."""
    bad = written(contamination(docs, benchmark).where("contaminated").select("text_key").distinct(), "contaminated")
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["text_key"], "left_anti")
