"""Near duplicates: SimHash fingerprints linked by searching Burkhard-Keller trees.

Fingerprints within `distance` bits agree entirely on at least two of
`distance` + 2 blocks of bits.  So each distinct fingerprint goes to one shard
for every pair of blocks, and every linked pair meets in some shard.  A shard is
one tree: a node's children are keyed by their integer Hamming distance to it,
and a search follows only the edges within `distance` of the query's distance.
All trees of a task are built and searched together, level by level, with numpy.

A tree joins what it finds at once: branches whose members are already connected
to the query are skipped, so a large group of near copies costs no comparison of
all its pairs, and a shard returns one link per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaul.llm.shared import LOWER, chunks, row_key, rows_among, spaced, stored, text_bytes, words
from loghaul.plans.components import connected_components

SHINGLE = 4
DISTANCE = 4
SEED = 42
# Node comparisons a search holds at once.
FRONTIER = 2_000_000


def text_fingerprints(column: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each text: bit set where over half of the shingles' XXH64 have it."""
    offsets, data = text_bytes(column)
    found = words(offsets, data)
    prints = np.zeros(len(column), np.uint64)
    if not len(found.start):
        return prints
    packed, start, end = spaced(LOWER[data], found)
    packed = packed.tobytes()
    count = np.bincount(found.row, minlength=len(column))
    last = np.cumsum(count)[found.row]  # one past the last word of the row
    here = np.arange(len(start))
    first = here[(here + shingle <= last) | ((count[found.row] < shingle) & (here == last - count[found.row]))]
    stop = end[np.minimum(first + shingle, last[first]) - 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(packed[a:b], SEED) for a, b in zip(start[first].tolist(), stop.tolist())], np.uint64)
    rows, begin = np.unique(found.row[first], return_index=True)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total = np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
    size = np.diff(np.append(begin, len(first)))
    prints[rows] = np.packbits(2 * total > size[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return prints


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """(id, row_key, fp): the fingerprint of every document as a signed 64-bit integer; 0 without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            prints = text_fingerprints(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row_key"),
                                              pa.array(prints.view(np.int64))], ["id", "row_key", "fp"])

    rows = docs.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row_key"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, row_key bigint, fp bigint")


def _roots(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Smallest member index of each member's group, given linked pairs and earlier groups."""
    label = np.arange(n) if label is None else label
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = np.minimum(new, new[label])
        if (new == label).all():
            return label
        label = new


def linked_groups(code: np.ndarray, shard: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """Group the fingerprints of each shard that are linked within `distance` bits.

    `code` holds different fingerprints within a shard, `shard` is sorted.
    Returns for each the index of its group's first member.
    """
    n = len(code)
    root = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.append(root, n))
    tree = np.repeat(root, sizes)
    # Build: on each level the first to arrive at a free (node, distance) edge becomes the child there.
    todo = np.flatnonzero(tree != np.arange(n))
    node, parent = tree.copy(), np.full(n, -1)
    edges, children, levels = [], [], []
    while len(todo):
        edge = node[todo] * 65 + np.bitwise_count(code[todo] ^ code[node[todo]])
        free, first, back = np.unique(edge, return_index=True, return_inverse=True)
        child = todo[first]
        parent[child] = node[child]
        edges.append(free)
        children.append(child)
        levels.append(child)
        node[todo] = child[back]
        todo = todo[node[todo] != todo]
    if not edges:
        return np.arange(n)
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]
    near = np.flatnonzero(edge % 65 <= distance)
    group = _roots(n, edge[near] // 65, child[near])
    # Search: only shards with more than one group; queries are cut to bound the frontier.
    asked = np.repeat(np.maximum.reduceat(group != tree, root), sizes).nonzero()[0]
    cost = np.cumsum(np.repeat(sizes, sizes)[asked])
    for part in np.split(asked, np.searchsorted(cost, np.arange(FRONTIER, cost[-1] if len(cost) else 0, FRONTIER))):
        low, high = group.copy(), group.copy()
        for level in reversed(levels):
            np.minimum.at(low, parent[level], low[level])
            np.maximum.at(high, parent[level], high[level])
        query, at = part, tree[part]
        pairs = []
        while len(query):
            other = (low[at] != high[at]) | (low[at] != group[query])
            query, at = query[other], at[other]
            away = np.bitwise_count(code[query] ^ code[at]).astype(np.int64)
            hit = away <= distance
            pairs.append((query[hit], at[hit]))
            begin = np.searchsorted(edge, at * 65 + np.maximum(away - distance, 0))
            count = np.searchsorted(edge, at * 65 + np.minimum(away + distance, 64), "right") - begin
            query = np.repeat(query, count)
            at = child[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]
        if pairs:
            group = _roots(n, *map(np.concatenate, zip(*pairs)), group)
    return group


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints `fp` as all pairs within `distance` bits do."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    block = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = np.array([a | b for a, b in combinations(block, 2)], np.uint64).view(np.int64).tolist()
    sharded = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                            .alias("pair", "bits"))
    shared = sharded.repartition("pair", "bits").sortWithinPartitions("pair", "bits")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            pair, bits = held["pair"].to_numpy(), held["bits"].to_numpy()
            # The last shard may go on in the next batch.
            whole = np.flatnonzero((pair != pair[-1]) | (bits != bits[-1])) if len(held) else ()
            cut = int(whole[-1]) + 1 if len(whole) else 0
            yield links(held.iloc[:cut])
            held = held.iloc[cut:]
        if held is not None:
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        pair, bits = rows["pair"].to_numpy(), rows["bits"].to_numpy()
        new = np.append(True, (pair[1:] != pair[:-1]) | (bits[1:] != bits[:-1])) if len(rows) else np.zeros(0, bool)
        shard = np.cumsum(new)
        paired = np.bincount(shard)[shard] > 1 if len(rows) else new
        fp = rows["fp"].to_numpy()[paired]
        group = linked_groups(fp.view(np.uint64), shard[paired], distance)
        hung = group != np.arange(len(group))
        return pd.DataFrame({"a": fp[hung], "b": fp[group[hung]]})

    return shared.mapInPandas(run, "a bigint, b bigint")


def grouped_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(id, row_key, fp, component, component_id) of every document; `component` is the group's smallest fp."""
    prints = stored(fingerprints(docs, id_column, text_column, shingle))
    different = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    groups = connected_components(stored(near_links(different.select("fp"), distance).distinct()))
    labelled = stored(different.join(groups, different["fp"] == groups["node"], "left")
                      .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    # One row per group and one per fingerprint: copies are combined by now.
    named = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(stored(labelled.join(named, "component").drop("first_id")), "fp")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `distance` bits.

    Returns one row per row of `docs`: the id, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id of the group.  Documents without words have
    fingerprint zero and are linked like any other.  Rows that share an id are
    grouped by their own texts.  A null id represents only a group without ids.
    """
    return grouped_fingerprints(docs, id_column, text_column, shingle, distance).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group, the one with the smallest id, with all columns.

    If several texts of a group have that id, or the group has no ids, one of the texts stays.
    """
    found = grouped_fingerprints(docs, id_column, text_column, shingle, distance)
    kept = (found.where(F.col("id").eqNullSafe(F.col("component_id")))
            .groupBy("component").agg(F.min("row_key").alias("row_key")))
    return rows_among(docs, stored(kept), "left_semi", id_column, text_column)
