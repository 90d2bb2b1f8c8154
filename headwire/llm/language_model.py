"""Scoring texts with a word bigram model that is interpolated by context frequency.

The probability of a word is a mixture of an even share, its relative
frequency, and its relative frequency after the word before it.  How much
each part counts depends on how often that context was seen; the weights are
learned by expectation-maximisation from counts that leave out the very
occurrence they predict.

Counts travel in bulk.  Documents are dealt into blocks; each block sends the
sorted keys of its distinct words and word pairs, cut into ranges of keys, and
gets the corpus counts back in the same order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.llm.batches import LOWER, SPACE, mix, pieces, span_keys, words
from headwire.llm.store import written

#: Characters of text in a block, and characters of the corpus for each range of keys.
BLOCK_CHARS, RANGE_CHARS = 4_000_000, 6_000_000
#: Steps per power of ten at which relative frequencies are told apart when weights are learned.
STEPS = 20

_END = np.uint64(0x5851F42D4C957F2D)
_ONE = np.uint64(1)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, with an end after each text, and the number of tokens of each text."""
    keys, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in table.to_batches():
        for _, data, bounds in pieces(batch, "text"):
            starts, ends, first = words(data, bounds, SPACE)
            keys.append(np.insert(span_keys(LOWER[data], starts, ends), first[1:], _END))
            sizes.append(np.diff(first) + 1)
    return np.concatenate(keys), np.concatenate(sizes)


def _grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of words (odd) and pairs (even), the place of each token's two keys, and text sizes."""
    tokens, sizes = _tokens(table)
    before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
    pairs = mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)
    distinct, place = np.unique(np.concatenate([tokens | _ONE, pairs & ~_ONE]), return_inverse=True)
    return distinct, place.reshape(2, -1), sizes


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys, byte by byte: first the lowest byte of each, at last the highest, which hardly change and compress well."""
    return keys.view(np.uint8).reshape(-1, 8).tobytes("F")


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _range_bounds(distinct: np.ndarray, ranges: int) -> np.ndarray:
    return np.searchsorted((distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))


def _block_counts(ranges: int):
    def run(table: pa.Table) -> pa.Table:
        distinct, place, sizes = _grams(table)
        learned = np.repeat(table.column("learned").to_numpy(), sizes)
        counts = np.bincount(place[:, learned].ravel(), minlength=len(distinct)).astype(np.uint32)
        at = _range_bounds(distinct, ranges)
        some = [i for i in range(ranges) if at[i] < at[i + 1]]
        return pa.table({"range": pa.array(some, pa.int32()), "block": pa.array([table.column("block")[0].as_py()] * len(some), pa.int32()),
                         "keys": pa.array([_packed(distinct[at[i]:at[i + 1]]) for i in some], pa.binary()),
                         "counts": pa.array([counts[at[i]:at[i + 1]].tobytes() for i in some], pa.binary())})
    return run


def _corpus_counts(table: pa.Table) -> pa.Table:
    """For each block the corpus counts of its keys; ``types`` and ``tokens`` of the range in its first row."""
    parts = [_unpacked(k.as_py()) for k in table.column("keys")]
    distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in table.column("counts")])
    totals = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
    of_words = totals[(distinct & _ONE) == _ONE]
    split = np.split(totals[place], np.cumsum([len(p) for p in parts])[:-1])
    rest = [0] * (len(parts) - 1)
    return pa.table({"range": table.column("range"), "block": table.column("block"), "totals": pa.array([t.tobytes() for t in split], pa.binary()),
                     "types": pa.array([int((of_words > 0).sum()), *rest], pa.int64()), "tokens": pa.array([int(of_words.sum()), *rest], pa.int64())})


def _counted_texts(docs: pa.Table, found: pa.Table) -> pa.Table:
    """Each text with the corpus counts of its tokens and of their pairs with the token before."""
    if not docs.num_rows:
        return pa.table({"doc_id": pa.array([], pa.int64()), "learned": pa.array([], pa.bool_()), "seen": pa.array([], pa.list_(pa.int64())), "pairs": pa.array([], pa.list_(pa.int64()))})
    _, place, sizes = _grams(docs)
    found = found.sort_by("range")
    totals = np.concatenate([np.frombuffer(t.as_py(), np.int64) for t in found.column("totals")])
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.table({"doc_id": docs.column("doc_id"), "learned": docs.column("learned"),
                     **{name: pa.ListArray.from_arrays(offsets, totals[at]) for name, at in zip(("seen", "pairs"), place)}})


def _slices(batches, rows: int = 250):
    """The batches in parts that are small enough to compute with."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Counts of all tokens, of the tokens before them and of the pairs, and each text's first token."""
    seen, pairs = (batch.column(c).flatten().to_numpy() for c in ("seen", "pairs"))
    sizes = batch.column("seen").value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    before = np.roll(seen, 1)
    before[first] = seen[first + sizes - 1]  # a text follows an end
    return seen, before, pairs, first, sizes


def _frequency_cells(total: int):
    def run(batches):
        for batch in _slices(batches):
            batch = batch.filter(batch.column("learned"))
            if not batch.num_rows:
                continue
            seen, before, pairs, _, _ = _arrays(batch)
            one = (seen - 1) / max(total - 1, 1)
            two = (pairs - 1) / np.maximum(before - 1, 1)
            steps = [np.where(f > 0, np.round(-STEPS * np.log10(np.maximum(f, 1e-300))), -1).astype(np.int64) + 1 for f in (one, two)]
            cells, n = np.unique((np.log2(before).astype(np.int64) << 40) + (steps[0] << 20) + steps[1], return_counts=True)
            mask = (1 << 20) - 1
            parts = cells >> 40, ((cells >> 20) & mask) - 1, (cells & mask) - 1, n
            yield pa.RecordBatch.from_arrays([*map(pa.array, parts)], names=["context", "one", "two", "n"])
    return run


def learn_weights(cells: np.ndarray, even: float, *, rounds: int = 50) -> np.ndarray:
    """Weights of the three parts for each power of two of the context's count.

    ``cells`` has rows of context, word and pair frequency (in steps below 1;
    -1 for none) and how many held-out tokens they were seen for.
    """
    weights = np.full((64, 3), 1 / 3)
    for context in np.unique(cells[:, 0]):
        rows = cells[cells[:, 0] == context]
        parts = np.stack([np.full(len(rows), even), *(np.where(f < 0, 0, 10 ** (-f / STEPS)) for f in rows[:, 1:3].T)], axis=1)
        for _ in range(rounds):
            shares = parts * weights[context]
            weights[context] = (shares / shares.sum(axis=1, keepdims=True) * rows[:, 3:]).sum(axis=0) / rows[:, 3].sum()
    return weights


def _scores(weights: np.ndarray, types: int, total: int):
    def run(batches):
        for batch in _slices(batches):
            seen, before, pairs, first, sizes = _arrays(batch)
            w = weights[np.log2(np.maximum(before, 1)).astype(np.int64)]
            word = w[:, 1] + np.where(before > 0, 0, w[:, 2])  # a context never seen says nothing
            chance = w[:, 0] / (types + 1) + word * seen / max(total, 1) + w[:, 2] * pairs / np.maximum(before, 1)
            base = np.log10((seen + 1) / (total + types + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.add.reduceat((seen > 0).astype(np.int64), first)),
                 pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(np.log10(chance), first))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def text_scores(docs: DataFrame, learned) -> DataFrame:
    """Log10 probabilities of every whole text, under a model of the rows where ``learned`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``:
    tokens are words (A-Z lower-cased) and one end per text, known ones occur
    in the learned texts, and ``base_score`` is that of single words with one
    added to every count.  After a word never seen, the weights are those
    after words seen once, and the share of pairs goes to single words.

    NULL and empty texts consist of their end.  Rows where ``learned`` is NULL
    are learned from.  Without any learned text every word has an even chance.
    Repeated rows count, and are scored, as often as they stand there.  Other
    columns aren't used, and an empty table gives an empty result.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, ranges = 1 + chars // BLOCK_CHARS, 1 + chars // RANGE_CHARS
    texts = docs.select("doc_id", "text", F.coalesce(learned, F.lit(True)).alias("learned"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))
    asked = texts.groupBy("block").applyInArrow(_block_counts(ranges), "range int, block int, keys binary, counts binary")
    found = written(asked.groupBy("range").applyInArrow(_corpus_counts, "range int, block int, totals binary, types long, tokens long"), "gram-counts")
    size = found.agg(F.sum("types"), F.sum("tokens")).first()
    types, total = size[0] or 0, size[1] or 0
    counted = written(texts.groupBy("block").cogroup(found.select("block", "range", "totals").groupBy("block")).applyInArrow(
        _counted_texts, "doc_id long, learned boolean, seen array<long>, pairs array<long>"), "counted-texts")
    cells = (counted.mapInArrow(_frequency_cells(total), "context long, one long, two long, n long")
             .groupBy("context", "one", "two").agg(F.sum("n").alias("n")).orderBy("context", "one", "two").toPandas().to_numpy(np.int64))
    scored = counted.mapInArrow(_scores(learn_weights(cells, 1 / (types + 1)), types, total), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
