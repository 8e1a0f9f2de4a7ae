"""Groups of similar sets, found through signatures that they share.

Texts are compared as sets of five-word shingles.  The caller says how similar two sets have
to be and gives each set signatures, so that similar ones share at least one: see
:mod:`rowaudit.llm.near_duplicates` and :mod:`rowaudit.llm.minhash_groups`.  Groups are the
connected components of all pairs that share a signature and are similar enough, without a
list of these pairs:

* Texts with equal sets share one node, so copies never meet in pairs.
* The centre of a signature is the node with the largest share of common shingles: of many edited
  copies the text they were made from.  Each node is checked against the centre it shares
  most signatures with, which links nearly all; then all nodes around those centres that still have
  nodes of another group.
* Two nodes x and y around a centre c can only still need a check if x isn't linked to c.
  Then x and y can link only if they differ from c in enough of the same elements.  So those
  differences are joined, the rarest first, in place of the pairs of the group.
* Checks count shared elements of whole sets.  A count per cell of the domain, 256 cells,
  rules out most other pairs before their sets are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.llm.hashfilter import build_filter, passes
from rowaudit.llm.joins import broadcast_if_small, prepare_session, row_key, shuffle_files_removed
from rowaudit.llm.textkernel import SPACED, Words, binary_rows, mix64, shingle_sets, text_slices
from rowaudit.operators.graph import component_labels

SHINGLE_WORDS = 5
SKETCH_CELLS = 256
ELEMENT_BYTES = 6


@dataclass(frozen=True)
class Likeness:
    """When two sets link, and how to find them.

    Sets link if they share ``percent`` or more of their union.  ``signatures`` takes the
    elements of several sets, the bounds of each and a mark on common elements, and returns
    signatures and the number of the set that each belongs to.
    """

    percent: int
    signatures: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    @property
    def apart(self) -> int:
        """Sets of a and b elements link if ``apart`` times the elements in which they differ
        are at most ``near`` times a + b."""
        return 100 + self.percent

    @property
    def near(self) -> int:
        return 100 - self.percent


def _set_nodes(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, whatever the order of its elements."""
    sums = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(mix64(elements), out=sums[1:])
    return mix64(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column("text")):
            yield (batch.slice(lo, hi - lo), *shingle_sets(Words(texts, SPACED), SHINGLE_WORDS))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, elements, first in _sets(batches):
        n = np.diff(first)
        cell = np.repeat(np.arange(len(n)), n) * SKETCH_CELLS + (elements >> np.uint64(40)).astype(np.int64)
        sketch = np.minimum(np.bincount(cell, minlength=len(n) * SKETCH_CELLS), 255).astype(np.uint8)
        yield pa.RecordBatch.from_pydict(
            {
                "id": rows.column("id"),
                "row_id": rows.column("row_id"),
                "n_shingles": pa.array(n.astype(np.int64)),
                "node": pa.array(_set_nodes(elements, first).view(np.int64)),
                "sketch": binary_rows(sketch, np.arange(len(n) + 1) * SKETCH_CELLS),
            }
        )


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of at least three texts, and of one in 250, of a slice."""
    for rows, elements, _ in _sets(batches):
        found, n = np.unique(elements, return_counts=True)
        found = found[n >= max(3, rows.num_rows // 250)]
        yield pa.RecordBatch.from_pydict({"shingle": pa.array(mix64(found).view(np.int64))})


def _emit_signatures(frequent: Broadcast, signatures: Callable) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, elements, first in _sets(batches):
            nodes = _set_nodes(elements, first)
            common = passes(frequent.value, mix64(elements))
            signature, own = signatures(elements, first, common)
            n_common = np.diff(np.r_[0, np.cumsum(common)][first])
            share = (100 * n_common // np.maximum(np.diff(first), 1)).astype(np.int16)
            once = np.zeros(len(nodes), bool)
            once[np.unique(nodes, return_index=True)[1]] = True  # copies in one slice say the same
            signature, own = signature[once[own]], own[once[own]]
            yield pa.RecordBatch.from_pydict(
                {
                    "signature": pa.array(signature.view(np.int64)),
                    "share": pa.array(share[own]),
                    "node": pa.array(nodes[own].view(np.int64)),
                }
            )

    return emit


def _emit_sets(wanted: Broadcast) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row_id").to_numpy(zero_copy_only=False).view(np.uint64)
            batch = batch.filter(pa.array(passes(wanted.value, ids)))
            for rows, elements, first in _sets(iter([batch])):
                nodes = pa.array(_set_nodes(elements, first).view(np.int64))
                packed = elements.view(np.uint8).reshape(-1, 8)[:, :ELEMENT_BYTES].ravel()
                yield pa.RecordBatch.from_pydict(
                    {"node": nodes, "row_id": rows.column("row_id"), "elements": binary_rows(packed, first * ELEMENT_BYTES)}
                )

    return emit


def _near_enough(like: Likeness) -> Callable:
    """Keep the pairs whose counts per cell don't rule out a link."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH_CELLS).astype(np.int16)
                for c in ("sketch_a", "sketch_b")
            )
            limit = like.near * (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy())
            near = like.apart * np.abs(a - b).sum(axis=1, dtype=np.int64) <= limit
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return keep


def _unpacked(elements: pa.BinaryScalar) -> np.ndarray:
    packed = np.frombuffer(elements.as_buffer(), np.uint8).reshape(-1, ELEMENT_BYTES)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :ELEMENT_BYTES] = packed
    return out.view(np.uint64).ravel()


def _compare(like: Likeness) -> Callable:
    """Whether a links to b, and all elements in which they differ.

    Elements that only a has are odd numbers, those that only b has are even.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, y in zip(batch.column("elements_a"), batch.column("elements_b"), strict=True):
                x, y = _unpacked(x), _unpacked(y)
                both = np.sort(np.concatenate([x * np.uint64(2) + np.uint64(1), y * np.uint64(2)]))
                pair = (both[1:] ^ both[:-1]) == 1
                alone = both[~(np.r_[pair, False] | np.r_[False, pair])]
                n, limit = like.apart * len(alone), like.near * (len(x) + len(y))
                rows.append((len(x), len(y), n <= limit, alone.view(np.int64)))
            columns = zip(*rows, strict=True) if rows else ((),) * 4
            types = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("a", "b", "component")),
                    *(pa.array(c, t) for c, t in zip(columns, types, strict=True)),
                ],
                ["a", "b", "component", "n_a", "n_b", "linked", "differences"],
            )

    return compare


COMPARED = "a long, b long, component long, n_a long, n_b long, linked boolean, differences array<long>"

#: Differences are told apart by how many sets around a centre have them, in powers of two.
SHARED_LEVELS = 12


def _difference_keys(centre: int, differences: np.ndarray) -> np.ndarray:
    return mix64(differences.view(np.uint64) ^ mix64(np.full(1, centre, np.int64).view(np.uint64)))


def _keys_of_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Half a key of every difference, and half a hash of the component that has it."""
    for batch in batches:
        n = np.diff(batch.column("differences").offsets.to_numpy())
        keys = [
            _difference_keys(b.as_py(), d.values.to_numpy())
            for b, d in zip(batch.column("b"), batch.column("differences"), strict=True)
        ]
        keys = np.concatenate([np.zeros(0, np.uint64), *keys])
        component = np.repeat(mix64(batch.column("component").to_numpy().view(np.uint64)), n)
        halves = [pa.array((x >> np.uint64(32)).astype(np.uint32).view(np.int32)) for x in (keys, component)]
        yield pa.RecordBatch.from_arrays(halves, ["key", "component"])


@dataclass(frozen=True)
class DifferenceRows:
    """The differences of sets around a centre that may lead to a link between two components.

    Let a and another set differ from the centre b, a without a link to b.  If the two link:

    * Ordered by how many sets share them, the first differences of a hold a common one; so
      many plus one as linked sets of its size may differ in are enough (``looked_up``).
    * Of the other set's differences over half are common ones, give or take the sizes.  So it
      is enough to find the first half (``found``), and none if half of them are its own.
    * If neither links to b, the one with fewer differences has at most half of those between
      the two.  It is the one that is found.
    """

    shared: Broadcast
    like: Likeness

    def __call__(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int, int]]:
        """(row, differences, their keys, their ranks, looked up, found) of each row with some."""
        apart, near = self.like.apart, self.like.near
        n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
        linked = batch.column("linked").to_numpy(zero_copy_only=False)
        for i, (b, d) in enumerate(zip(batch.column("b"), batch.column("differences"), strict=True)):
            d = d.values.to_numpy()
            keys = _difference_keys(b.as_py(), d)
            level = np.zeros(len(d), np.int64)
            higher = np.ones(len(d), bool)
            for up in range(1, SHARED_LEVELS + 1):
                higher &= passes(self.shared.value, keys ^ np.uint64(up << 50))
                level += higher
            most = near * n_a[i] // self.like.percent + 1
            own = np.count_nonzero(level == 0)  # no set of another component has these
            larger = near * (n_b[i] - n_a[i])
            found = min(len(d) - (apart * len(d) + larger) // (2 * apart), most)
            if not linked[i]:
                found = min(found, (most - 1) // 2 + 1)
            if apart * (len(d) - 2 * own) <= larger:
                found = 0
            looked_up = 0 if linked[i] else most
            if own < max(found, looked_up):
                at = np.lexsort((keys, level))[own : max(found, looked_up)]
                yield i, d[at], keys[at], np.arange(own, own + len(at)), looked_up, found


#: Marks keys of differences that are looked up, and of those that are found.
LOOKED_UP, FOUND = np.uint64(21 << 50), np.uint64(22 << 50)


def _keys_of_rows(rows_of: DifferenceRows) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros(0, np.uint64)]
            for _, _, keys, rank, looked_up, found in rows_of(batch):
                out += [keys[rank < looked_up] ^ LOOKED_UP, keys[rank < found] ^ FOUND]
            yield pa.RecordBatch.from_pydict({"key": pa.array(np.concatenate(out).view(np.int64))})

    return emit


def _meeting_rows(rows_of: DifferenceRows, keys_of_rows: Broadcast) -> Callable:
    """One row per difference that is looked up and found.  ``rest`` counts a's from there on."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0, bool),) * 2]
            n = np.diff(batch.column("differences").offsets.to_numpy()).astype(np.int64)
            for i, differences, keys, rank, looked_up, found in rows_of(batch):
                looks = (rank < looked_up) & passes(keys_of_rows.value, keys ^ FOUND)
                is_found = (rank < found) & passes(keys_of_rows.value, keys ^ LOOKED_UP)
                at = np.flatnonzero(looks | is_found)
                out.append((np.full(len(at), i), np.full(len(at), n[i]), differences[at], n[i] - rank[at], looks[at], is_found[at]))
            row, *columns = map(np.concatenate, zip(*out, strict=True))
            ends = [batch.column(c).take(pa.array(row)) for c in ("a", "b")]
            yield pa.RecordBatch.from_arrays(
                [*ends, *map(pa.array, columns)], ["a", "b", "n", "difference", "rest", "looked_up", "found"]
            )

    return emit


def _with_sketches(pairs: DataFrame, nodes: DataFrame, like: Likeness) -> DataFrame:
    """The node pairs (a, b) that may link."""
    for side in ("a", "b"):
        columns = {"node": side, "n_shingles": f"n_{side}", "sketch": f"sketch_{side}"}
        pairs = pairs.join(nodes.select(*[F.col(c).alias(name) for c, name in columns.items()]), side)
    return pairs.mapInArrow(_near_enough(like), "a long, b long").checkpoint()


def _with_sets(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, columns: list[str], like: Likeness) -> DataFrame:
    """Compare the whole sets of the node pairs (a, b, component): those columns of COMPARED."""
    pairs = pairs.checkpoint()
    filters = []
    for side in ("a", "b"):
        # One text of each node.  Few pairs go to the texts; only the others are shuffled to meet them.
        ends = pairs.select(F.col(side).alias("node")).distinct()
        chosen = nodes.join(ends, "node", "left_semi").select("node", "row_id").checkpoint()
        filters.append(build_filter(chosen, "row_id"))
        sets = (
            texts.mapInArrow(_emit_sets(filters[-1]), "node long, row_id long, elements binary")
            .join(broadcast_if_small(chosen), ["node", "row_id"], "left_semi")
            .select(F.col("node").alias(side), F.col("elements").alias(f"elements_{side}"))
        )
        pairs = (broadcast_if_small(pairs) if side == "a" else pairs).join(sets, side)
    compared = pairs.mapInArrow(_compare(like), COMPARED).select(*columns).checkpoint()
    for used in filters:  # the stored rows don't need them again
        used.destroy()
    return compared


def grouped_rows(docs: DataFrame, id_col: str, text_col: str, like: Likeness) -> DataFrame:
    """(id, row_id, n_shingles, node, component) per row of ``docs``."""
    prepare_session(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_id"),
        F.col(text_col).alias("text"),
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    described = texts.mapInArrow(
        _describe, f"id {id_type}, row_id long, n_shingles long, node long, sketch binary"
    ).checkpoint()
    with_words = described.filter("n_shingles > 0")
    nodes = with_words.groupBy("node").agg(
        F.min("row_id").alias("row_id"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch")
    )
    frequent = build_filter(texts.mapInArrow(_frequent, "shingle long"), "shingle")
    pairs = _around_centres(
        texts.mapInArrow(_emit_signatures(frequent, like.signatures), "signature long, share short, node long")
    )
    frequent.destroy()
    nearest = pairs.groupBy("a").agg(F.max(F.struct("n", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    nearest = _with_sketches(nearest, nodes, like).withColumn("component", F.col("a"))
    links = _links(_with_sets(nearest, nodes, texts, ["a", "b", "linked"], like))
    labels = component_labels(links).checkpoint()

    compared = _with_sets(_around_open_centres(pairs, labels), nodes, texts, ["*"], like)
    links = links.unionByName(_links(compared))
    labels = component_labels(links).checkpoint()
    groups = nodes.join(labels, "node", "left").select(
        F.col("node").alias("a"), "n_shingles", F.coalesce("component", "node").alias("component")
    )
    open_pairs = _with_sketches(_sharing_differences(compared, groups, like), nodes, like)
    if not open_pairs.isEmpty():
        open_pairs = open_pairs.withColumn("component", F.col("a"))
        more = _links(_with_sets(open_pairs, nodes, texts, ["a", "b", "linked"], like))
        labels = component_labels(links.unionByName(more))
    return (
        described.drop("sketch")
        .join(labels, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )


def _links(compared: DataFrame) -> DataFrame:
    return compared.filter("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _around_centres(signatures: DataFrame) -> DataFrame:
    """(a, b, n): the nodes a that share n signatures with their centre b."""
    holders = Window.partitionBy("signature")
    return (
        signatures.withColumns(
            {
                "centre": F.max(F.struct("share", "node")).over(holders),
                "previous": F.lag("node").over(holders.orderBy("node")),
            }
        )
        .select(F.col("node").alias("a"), F.col("centre.node").alias("b"), "previous")
        .filter((F.col("a") != F.col("b")) & ~F.col("a").eqNullSafe(F.col("previous")))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )


def _around_open_centres(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs (a, b, component of a) around those centres b that have a node of another group."""
    for side in ("a", "b"):
        group = labels.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
        pairs = pairs.join(group, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
    is_open = F.col("group_a") != F.col("group_b")
    pairs = pairs.select("a", "b", F.col("group_a").alias("component"), is_open.alias("open")).checkpoint()
    return pairs.join(pairs.filter("open").select("b").distinct(), "b", "left_semi").drop("open")


def _sharing_differences(compared: DataFrame, groups: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of different groups around one centre that differ from it alike.

    The first difference that a linked pair shares leaves room for all others that it has to
    share.
    """
    held = (
        compared.mapInArrow(_keys_of_differences, "key int, component int")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("count"), F.min("component").alias("least"), F.max("component").alias("most"))
        .filter("least != most")
    )
    level = F.explode(F.sequence(F.lit(1), F.least(F.floor(F.log2("count")), F.lit(SHARED_LEVELS)).cast("int")))
    held = held.select("key", level.alias("level"))
    shared = build_filter(held.select(F.expr("shiftleft(CAST(key AS BIGINT), 32) ^ shiftleft(CAST(level AS BIGINT), 50)").alias("key")), "key")
    rows_of = DifferenceRows(shared, like)
    keys = build_filter(compared.mapInArrow(_keys_of_rows(rows_of), "key long"), "key")
    rows = compared.mapInArrow(
        _meeting_rows(rows_of, keys),
        "a long, b long, n long, difference long, rest long, looked_up boolean, found boolean",
    ).checkpoint()
    shared.destroy()
    keys.destroy()
    x, y = (
        rows.filter(kind)
        .join(groups, "a")
        .select("b", "difference", *[F.col(c).alias(f"{side}_{c}") for c in ("a", "n", "rest", "component", "n_shingles")])
        for side, kind in (("x", "looked_up"), ("y", "found"))
    )
    must_share = f"{like.apart} * (x_n + y_n) - {like.near} * (x_n_shingles + y_n_shingles)"
    return (
        x.join(y, ["b", "difference"])
        .filter(f"x_component != y_component AND 100 * x_n_shingles >= {like.percent} * y_n_shingles")
        .filter(f"100 * y_n_shingles >= {like.percent} * x_n_shingles")
        .filter(f"{2 * like.apart} * least(x_rest, y_rest) >= {must_share}")
        .select(F.least("x_a", "y_a").alias("a"), F.greatest("x_a", "y_a").alias("b"))
        .distinct()
    )


def groups_of_likeness(docs: DataFrame, id_col: str, text_col: str, like: Likeness) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    component_id is the smallest id in the row's group, itself included.  NULL texts and
    texts without words have no shingles, link with nothing and form groups of their own;
    rows that repeat an id keep one output row each.  A NULL id stays NULL and never names
    a group that has another id.
    """
    with shuffle_files_removed(docs.sparkSession):
        members = grouped_rows(docs, id_col, text_col, like)
    smallest = members.filter("n_shingles > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
    )
