import hashlib
import random

import numpy as np
import xxhash

from loghaul.llm import exact_dedup, simhash, substring_dedup, suffix_dedup
from loghaul.llm.shared import WORD
from loghaul.plans.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates_equal_a_grouping_by_text(docs, texts, no_docs):
    found = by_id(exact_dedup.exact_duplicates(docs, capacity=3))  # buckets must split
    for i, text in texts.items():
        same = [j for j, other in texts.items() if (other or "") == (text or "")]
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), i == max(same))
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in texts.values()})
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_directory_gives_every_cell_one_bucket_within_capacity(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id) AS key").union(spark.range(50).selectExpr("7L AS key"))
    cells = exact_dedup.directory(keys, 40).collect()
    assert len({c["cell"] for c in cells}) == len(cells)
    held = keys.selectExpr("cast(shiftrightunsigned(key, 50) as int) AS cell").toPandas()["cell"].value_counts()
    sizes = {}
    for c in cells:
        sizes[c["bucket"]] = sizes.get(c["bucket"], 0) + held[c["cell"]]
    full = {c["bucket"] for c in cells if c["depth"] < exact_dedup.MAX_DEPTH}
    assert all(sizes[b] <= 40 for b in full) and max(sizes.values()) >= 50


def fingerprint(text):
    import re

    words = re.findall(WORD, (text or "").translate(LOWER))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, distance):
    """Smallest key each key reaches, by comparing all pairs."""
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            low = min(label[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= distance)
            changed |= low < label[i]
            label[i] = min(label[i], low)
    return label


def test_near_duplicates_equal_all_pairs(docs, texts, no_docs):
    codes = {i: fingerprint(t) for i, t in texts.items()}
    label = groups(codes, 4)
    found = by_id(simhash.near_duplicates(docs))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{c:016x}" for i, c in codes.items()}
    assert {i: r["component_id"] for i, r in found.items()} == label
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(label.values())
    assert simhash.near_duplicates(no_docs).count() == 0


def test_trees_link_dense_and_sparse_shards_as_all_pairs_do():
    rng = random.Random(5)
    codes, shards = [], []
    for shard, centres in enumerate([1, 3, 40, 1]):
        own = {rng.getrandbits(64) for _ in range(centres)}
        for c in list(own):
            own |= {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(7))) & (1 << 64) - 1 for _ in range(30)}
        codes += own
        shards += [shard] * len(own)
    group = simhash.linked_groups(np.array(codes, np.uint64), np.array(shards), 4)
    expected = {}
    for shard in set(shards):
        own = {i: codes[i] for i in range(len(codes)) if shards[i] == shard}
        expected |= groups(own, 4)
    assert group.tolist() == [expected[i] for i in range(len(codes))]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a int, b int")).collect()
    label = {r["node"]: r["component"] for r in found}
    assert len(found) == len(label) == 40 + 30 + 2
    assert all(label[i] == 1 for i in range(1, 41)) and all(label[i] == 100 for i in range(100, 130))
    assert label[300] == label[301] == 300


def test_repeated_strings_equal_a_count_of_all_strings(docs, texts, no_docs):
    for length, capacity in ((400, 100), (40, 100), (40, 1)):  # at 1, shared strings overfill their buckets
        counts = {}
        raw = {i: (t or "").encode() for i, t in texts.items()}
        for b in raw.values():
            for k in range(len(b) - length + 1):
                counts[b[k:k + length]] = counts.get(b[k:k + length], 0) + 1
        found = by_id(suffix_dedup.remove_repeated_strings(docs, length=length, part=min(64, length // 2),
                                                           capacity=capacity))
        for i, b in raw.items():
            gone = [False] * len(b)
            for k in range(len(b) - length + 1):
                if counts[b[k:k + length]] > 1:
                    gone[k:k + length] = [True] * length
            spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
            row = found[i]
            assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(b), sum(gone), spans)
            assert bytes(row["kept"]) == bytes(x for x, g in zip(b, gone) if not g)
    assert suffix_dedup.remove_repeated_strings(no_docs).count() == 0


def test_suffix_levels_find_repeats_across_batches_and_stay_few():
    rng = np.random.default_rng(1)
    batches = [rng.integers(0, 20_000, rng.integers(1, 900)).astype(np.uint64) for _ in range(40)]
    index = suffix_dedup.SuffixLevels()
    for b in batches:
        index.add(b, np.zeros(len(b), bool))
    names, inverse, counts = np.unique(np.concatenate(batches), return_inverse=True, return_counts=True)
    assert (index.repeated == (counts[inverse] > 1)).all()
    assert len(index.levels) <= 12


def test_repeated_passages_keep_the_first_document(docs, texts, no_docs):
    for window, capacity in ((50, 100), (5, 100), (5, 1)):
        seen, expected = set(), {}
        for i in sorted(texts):
            words = (texts[i] or "").encode().split()
            own = [tuple(words[k:k + window]) for k in range(len(words) - window + 1)]
            gone = [False] * len(words)
            for k, w in enumerate(own):
                if w in seen:
                    gone[k:k + window] = [True] * window
            seen |= set(own)
            expected[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
        found = by_id(substring_dedup.remove_repeated_passages(docs, window=window, part=min(16, window // 2),
                                                               capacity=capacity))
        assert {i: (r["n_words"], r["n_removed"], r["kept"]) for i, r in found.items()} == expected
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0
