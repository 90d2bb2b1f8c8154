"""Groups of near-duplicate documents, found by a Hamming join of MinHash signatures.

A document is the set of its distinct five-word shingles.  Its signature is
55 MinHash values of 12 bits, in 11 chunks of five.  Two signatures that
differ in at most 21 values have a chunk that differs in at most one, so
each chunk is looked up five times, each time without one of its values:
every pair within that distance meets.  Pairs further apart meet too unless
each of their chunks differs in two values or more, so a pair with a
similarity of 0.8 is missed less than once in a million.

Pairs that meet are screened by the parities of their sets: each shingle
flips one of 512 bits, so the bits that differ are never more than the
shingles that only one of the two has.  What passes is confirmed on the full
shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwire.llm.batches import by_piece, mix, shingles
from headwire.llm.components import components
from headwire.llm.store import written

WORDS = 5
CHUNKS = 11
VALUES = 5
BITS = 12
PARITY_BITS = 512
#: Copies of one shingle set are dealt over up to so many shares when they are joined to their group.
SHARES = 1000

_SIGNATURE = [f"s{i}" for i in range(CHUNKS)]
_PARITIES = [f"p{i}" for i in range(PARITY_BITS // 64)]
_MASKS = [((1 << BITS) - 1) << (BITS * i) for i in range(VALUES)]
_FEATURES = ", ".join(["id long", "text_key long", "n_shingles long", "set_key long", *(f"{c} long" for c in _SIGNATURE + _PARITIES)])
_SETS = "id long, shingles array<long>"


def _seeds(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _distinct(keys: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return [np.unique(keys[a:b]) for a, b in zip(first[:-1], first[1:])]


def _features(piece, data, bounds):
    keys, first = shingles(data, bounds, WORDS)
    sets = _distinct(keys, first)
    sizes = np.array([len(s) for s in sets])
    some = np.flatnonzero(sizes)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    at = (np.cumsum(sizes) - sizes)[some]
    chunks = np.zeros((CHUNKS, len(some)), np.uint64)
    parities = np.zeros((PARITY_BITS // 64, len(some)), np.uint64)
    set_key = np.zeros(0, np.uint64)
    if len(some):
        set_key = np.add.reduceat(mix(values), at)
        seeds = _seeds(2 * CHUNKS * VALUES)
        for k in range(CHUNKS * VALUES):
            low = np.minimum.reduceat((values ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1)), at)
            chunks[k // VALUES] |= (mix(low) >> np.uint64(64 - BITS)) << np.uint64(BITS * (k % VALUES))
        for i, (a, size) in enumerate(zip(at, sizes[some])):
            odd = np.bincount(values[a:a + size].astype(np.int64) & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
            parities[:, i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)

    def spread(column):  # NULL for texts without words
        return pa.array(column.view(np.int64)).take(pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0))

    return [piece.column("id"), piece.column("text_key"), pa.array(sizes, pa.int64()), spread(set_key), *map(spread, [*chunks, *parities])]


def _shingle_sets(piece, data, bounds):
    keys, first = shingles(data, bounds, WORDS)
    sets = _distinct(keys, first)
    offsets = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
    return [piece.column("id"), pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]


def _texts(docs: DataFrame) -> DataFrame:
    key = F.xxhash64("text")
    return docs.select(F.coalesce("doc_id", key).cast("long").alias("id"), key.alias("text_key"), "text")


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sets differ in too many shingles to be linked."""
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    differing = sum(F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in _PARITIES)
    return differing * (100 + percent) <= sizes * (100 - percent)


def _lookups(nodes: DataFrame, *columns: str) -> DataFrame:
    """``columns`` once for each chunk and left-out value, with the ``key`` of the chunk's other values."""
    chunk = F.posexplode(F.array(*_SIGNATURE)).alias("chunk", "bits")
    rest = F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(~m)) for m in _MASKS])).alias("left_out", "rest")
    return (nodes.select(*columns, chunk).select(*columns, "chunk", rest)
            .select(*columns, F.xxhash64("chunk", "left_out", "rest").alias("key")))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``nodes`` with the ``root`` of their group so far."""
    return nodes.join(roots, nodes["id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "id")).drop("node")


def _open_keys(lookups: DataFrame) -> DataFrame:
    """The keys of lookups whose nodes are in different groups."""
    return lookups.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")


def _hubs(members: DataFrame) -> DataFrame:
    """The node of each lookup that meets most others over all its lookups: the original, where there are many copies."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    central = members.select("key", "id").join(sizes, "key").groupBy("id").agg(F.sum("size").alias("meets"))
    best = members.select("key", "id").join(central, "id").groupBy("key").agg(F.max(F.struct("meets", "id"))["id"].alias("id"))
    return best.join(members, ["key", "id"])


def _rival_pairs(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one lookup that are in different groups and may be linked."""
    rivals = F.col("x.root") < F.col("y.root") if others is members else F.col("x.root") != F.col("y.root")
    return (members.alias("x").join(others.alias("y"), (F.col("x.key") == F.col("y.key")) & rivals & _may_link("x", "y", percent))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def _confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(nodes.select("id", "text_key"), "id")
    texts = _texts(docs).join(wanted, ["id", "text_key"], "left_semi")
    sets = written(texts.mapInArrow(by_piece("text", _SETS, _shingle_sets), _SETS).dropDuplicates(["id"]), "shingle-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(shared * (100 + percent) >= (F.size("set_a") + F.size("set_b")) * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, *, percent: int = 85) -> DataFrame:
    """The group of each document: ``doc_id, text_key, n_shingles, component_id, kept``.

    Documents whose shingle sets have ``percent`` or more of their union in
    common are linked, and ``component_id`` is the smallest doc_id reachable
    over links.  ``kept`` marks the document with that id.

    Equal sets are one node of the graph.  Nodes are first compared with the
    smallest node of every lookup they share, which joins most copies to
    their original.  Where a lookup still has nodes in different groups, they
    are compared with the one that meets most others, which joins copies
    that differ more from each other than from their original.  Only nodes
    that are still apart after that are compared with each other.

    A text without words (NULL, empty, white space) is a group of its own.
    A document without doc_id is its own group's smallest only when no
    document with an id is linked.  Repeated rows stay repeated.  An empty
    table gives an empty result; other columns of ``docs`` are not used.
    """
    features = written(_texts(docs).mapInArrow(by_piece("text", _FEATURES, _features), _FEATURES), "signatures")
    firsts = features.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("id"))
    nodes = written(features.join(firsts, ["set_key", "id"]).dropDuplicates(["id"]), "nodes")

    lookups = _lookups(nodes, "id")
    shared = lookups.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    pairs = (lookups.join(shared, "key").where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    pairs = (pairs.join(nodes.alias("x"), F.col("a") == F.col("x.id")).join(nodes.alias("y"), F.col("b") == F.col("y.id"))
             .where(_may_link("x", "y", percent)).select("a", "b"))
    links = written(_confirmed(written(pairs, "hub-pairs"), docs, nodes, percent), "links")
    roots = components(links)

    grouped = _with_roots(nodes, roots)
    lookups = _lookups(grouped, "id", "root")
    members = lookups.join(_open_keys(lookups), "key").drop("root")
    members = written(members.join(nodes.select("id", "n_shingles", *_PARITIES), "id"), "open-lookups")

    some = written(_with_roots(members, roots), "members")
    more = _confirmed(written(_rival_pairs(some, _hubs(some), percent), "rival-pairs"), docs, nodes, percent)
    links = written(links.unionByName(more), "more-links")
    rest = _with_roots(members, components(links))
    rest = written(rest.join(_open_keys(rest), "key"), "rest")
    roots = components(links.unionByName(_confirmed(written(_rival_pairs(rest, rest, percent), "open-pairs"), docs, nodes, percent)))

    of_set = firsts.join(roots, firsts.id == roots.node, "left").select("set_key", F.coalesce("root", "id").alias("component_id"))
    features = features.select("id", "text_key", "n_shingles", "set_key", F.pmod(F.xxhash64("id", "text_key"), F.lit(SHARES)).alias("share"))
    of_share = features.select("set_key", "share").distinct().join(of_set, "set_key")
    out = features.join(of_share, ["set_key", "share"], "left")
    group = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias("doc_id"), "text_key", "n_shingles", group.alias("component_id"), (F.col("id") == group).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, *, percent: int = 85) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near duplicates of a document that stays.

    Rows that repeat both doc_id and text are reduced to one as well, unless
    they have no words.
    """
    groups = near_duplicate_groups(docs, percent=percent).groupBy("doc_id", "text_key").agg(
        F.first("kept").alias("kept"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n"))
    special = written(groups.where("not kept or (n > 1 and n_shingles > 0)").select("doc_id", "text_key", "kept"), "copies")

    def rows_of(listed, how):
        same = (F.coalesce(docs["doc_id"], F.xxhash64(docs["text"])) == listed["doc_id"]) & (F.xxhash64(docs["text"]) == listed["text_key"])
        return docs.join(listed, same, how)

    return rows_of(special, "left_anti").unionByName(rows_of(special.where("kept"), "left_semi").dropDuplicates(["doc_id", "text"]))
