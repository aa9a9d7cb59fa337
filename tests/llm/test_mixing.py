from loghaul.llm import mixing


def shares(sizes, weights, cap):
    """Targets by giving out the total again and again until no source is above its cap."""
    total, target, open_ = sum(sizes.values()), {}, dict(sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    while open_:
        left = total - sum(target.values())
        part = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if part[s] >= cap * sizes[s]]
        if not over:
            return target | part
        for s in over:
            target[s] = cap * sizes[s]
            del open_[s]
    return target


def test_targets_reshare_what_is_over(spark):
    sizes = {"a": 10, "b": 5000, "c": 700, "d": 1, "e": 0, None: 4000}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"))
    expected = shares(sizes, (5, 2, 1), 3)
    assert all(abs(r["target"] - expected[r["source"]]) < 1e-6 for r in found.collect())
    assert abs(sum(expected.values()) - sum(sizes.values())) < 1e-6


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (1 + i % 50), ["a", "b", None][i % 7 % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    first = mixing.mixed_words(docs).toPandas().sort_values("doc_id", ignore_index=True)
    again = mixing.mixed_words(docs.repartition(7)).toPandas().sort_values("doc_id", ignore_index=True)
    assert first.equals(again)
    by_target = first.groupby("target")["taken"].sum()
    assert len(by_target) == 3 and all(abs(taken / target - 1) < 0.01 for target, taken in by_target.items())
    assert (first["taken"] <= 3 * first["size"]).all()


def test_mix_repeats_documents_with_all_columns(docs, no_docs):
    copies = {r["doc_id"]: r["copies"] for r in mixing.mixed_words(docs).collect()}
    rows = mixing.mix(docs).collect()
    assert len(copies) == docs.count()
    assert sorted((r["doc_id"], r["copy"]) for r in rows) == sorted((i, k + 1) for i, n in copies.items() for k in range(n))
    assert rows[0].__fields__ == [*docs.columns, "copy"]
    assert mixing.mix(no_docs).count() == 0
