import hashlib

import pytest
from pyspark.sql import functions as F

from loghaul.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climbed(nodes, fanout):
    """Root of a list of digests, and the siblings of each of them level by level."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
        proofs = [p + "".join(runs[a // fanout][:a % fanout] + runs[a // fanout][a % fanout + 1:])
                  for p, a in zip(proofs, at)]
        at, nodes = [a // fanout for a in at], [sha("".join(run)) for run in runs]
    return nodes[0], proofs


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_tree_equals_one_built_in_plain_python(spark, fanout):
    # Made-up rows: groups of 1 to 70, a null group, null and repeated ids, a repeated row, clashing names.
    rows = [(None if i % 11 == 3 else i // 2 * 2, ["en", "é", None, "z" * 9][(i % 7) % 4], None if i % 5 else f"tëxt {i}", i)
            for i in range(137)] + [(500, "single", "", 1), (0, "en", None, 7), (0, "en", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, size int").repartition(5)
    rows = docs.withColumn("leaf", manifest.record_digest("doc_id", "lang", "text")).withColumn("tree", F.lit(1))
    found = manifest.merkle_tree(rows, keep=("size", "tree"), fanout=fanout).withColumns(
        {"proof": manifest.proof_digest(), "same": manifest.folded_root("leaf")}).collect()

    groups = {}
    for r in docs.collect():
        leaf = sha(field(r["doc_id"]) + field(r["lang"]) + field(r["text"]))
        groups.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climbed([leaf for _, _, leaf in sorted(groups[g])], fanout) for g in names}
    root, upper = climbed([trees[g][0] for g in names], fanout)
    expected = sorted((key if known else -1, leaf, trees[g][0], root, sha(own + above))
                      for g, above in zip(names, upper)
                      for (known, key, leaf), own in zip(sorted(groups[g]), trees[g][1]))
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"])
                  for r in found) == expected
    assert all(r["same"] == root and r["tree"] == 1 for r in found)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    rows = rows.withColumn("leaf", manifest.record_digest("doc_id")).withColumn(
        "copy", manifest.record_digest(F.when(F.col("doc_id") == 7, 8).otherwise(F.col("doc_id"))))
    found = manifest.merkle_tree(rows, keep=("copy",)).where(manifest.folded_root("copy") != F.col("root")).collect()
    assert [r["doc_id"] for r in found] == [7]


def test_no_rows_and_a_single_row(spark):
    rows = spark.createDataFrame([(None, None, sha("x"))], "doc_id bigint, lang string, leaf string")
    assert manifest.merkle_tree(rows.limit(0)).count() == 0
    only = manifest.merkle_tree(rows).first()
    assert only["root"] == only["subroot"] == only["leaf"] == sha("x") and only["path"] == []
