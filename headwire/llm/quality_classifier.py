"""A small convolutional network over the bytes of a text, which tells good documents from bad ones.

Each filter looks at 8 bytes, at every fourth position, so that its views
overlap and cover the whole text.  The strongest answer of each filter over
the text (max-pooling) goes into one logistic output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.llm.batches import by_piece, pieces
from headwire.llm.text import bucket

WIDTH, STRIDE, CODES, FILTERS = 8, 4, 6, 24
#: Bytes that are looked at together; longer texts take several turns.
SPAN = 1 << 16

Network = dict[str, np.ndarray]


def _views(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    if len(text) < WIDTH or (len(text) - WIDTH) % STRIDE:
        text = np.append(text, np.zeros(max(WIDTH - len(text), -(len(text) - WIDTH) % STRIDE), np.uint8))
    return np.lib.stride_tricks.sliding_window_view(codes[text].reshape(-1), WIDTH * CODES)[::STRIDE * CODES]


def _strongest(net: Network, text: np.ndarray) -> np.ndarray:
    """The largest answer of each filter over the whole text."""
    starts = range(0, max(1, len(text) - WIDTH + STRIDE), SPAN)
    return np.max([(_views(net["codes"], text[a:a + SPAN + WIDTH - STRIDE]) @ net["filters"]).max(axis=0) for a in starts], axis=0)


def score(net: Network, text: np.ndarray) -> float:
    """The probability that the text (its bytes) is good."""
    pooled = np.maximum(_strongest(net, text) + net["bias"], 0)
    return float(1 / (1 + np.exp(-np.clip(pooled @ net["out"] + net["base"][0], -30, 30))))


def train(texts: list[np.ndarray], good: list[int], *, rounds: int = 12, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network by Adam on single texts; without both kinds of label it always answers one half."""
    rng = np.random.default_rng(seed)
    net = {"codes": rng.normal(0, 0.5, (256, CODES)), "filters": rng.normal(0, 0.2, (WIDTH * CODES, FILTERS)),
           "bias": np.zeros(FILTERS), "out": rng.normal(0, 0.2, FILTERS), "base": np.zeros(1)}
    net = {k: v.astype(np.float32) for k, v in net.items()}
    if len(set(good)) < 2:
        return net | {"out": np.zeros(FILTERS, np.float32)}
    share = np.bincount(good) / len(good)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    step, batch = 0, 16
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            slope = {k: np.zeros_like(v) for k, v in net.items()}
            for i in chosen:
                views = _views(net["codes"], texts[i])
                answers = views @ net["filters"]
                at = answers.argmax(axis=0)
                pooled = np.maximum(answers[at, range(FILTERS)] + net["bias"], 0)
                chance = 1 / (1 + np.exp(-np.clip(pooled @ net["out"] + net["base"][0], -30, 30)))
                error = (chance - good[i]) / (2 * share[good[i]] * len(chosen))
                back = error * net["out"] * (pooled > 0)
                slope["out"] += error * pooled
                slope["base"] += error
                slope["bias"] += back
                slope["filters"] += views[at].T * back
                seen = np.append(texts[i], np.zeros(WIDTH + STRIDE, np.uint8))[(at * STRIDE)[:, None] + np.arange(WIDTH)]
                np.add.at(slope["codes"], seen, (net["filters"] * back).T.reshape(FILTERS, WIDTH, CODES))
            step += 1
            for k, (mean, square) in moments.items():
                mean += 0.1 * (slope[k] - mean)
                square += 0.001 * (slope[k] ** 2 - square)
                net[k] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, *, sample: int = 3000, longest: int = 20_000) -> Network:
    """Train on up to ``sample`` labelled documents, without those of more than ``longest`` characters.

    The sample is the same at every run.  Only documents whose
    ``bucket(doc_id, 3)`` isn't 1 are used; the others stay for testing.
    """
    chosen = (labels.where("quality in (0, 1)").where(bucket(F.col("doc_id"), 3) != 1)
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).collect())
    rows.sort(key=lambda r: r.doc_id)
    return train([np.frombuffer(r.text.encode(), np.uint8) for r in rows], [r.quality for r in rows])


def with_quality_scores(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``score`` (0 to 1) of every row's whole text; NULL is scored as empty."""
    schema = "doc_id long, text_key long, score double"

    def scores(piece, data, bounds):
        values = [score(net, data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return [piece.column("doc_id"), piece.column("text_key"), pa.array(values, pa.float64())]

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(by_piece("text", schema, scores), schema)


def keep_likely_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores one half or more."""
    net = fit(docs, labels)

    def keep(batches):
        for batch in batches:
            for piece, data, bounds in pieces(batch, "text"):
                yield piece.filter(pa.array([score(net, data[a:b]) >= 0.5 for a, b in zip(bounds[:-1], bounds[1:])]))

    return docs.mapInArrow(keep, docs.schema)
