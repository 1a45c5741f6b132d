from collections import Counter, defaultdict

import pytest

from strata.llm.mixing import mix_table, mixed, source_targets
from strata.llm.sharding import shard_table, stratified_shards


def poured(sizes, weights, epochs):
    """Targets by clamping and sharing the excess again until none is above."""
    total, caps, fixed = sum(sizes), [s * epochs for s in sizes], set()
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        left = total - sum(caps[i] for i in fixed)
        level = left / sum(weights[i] for i in free) if free else 0
        over = {i for i in free if weights[i] * level > caps[i]}
        if not over:
            return [caps[i] if i in fixed else weights[i] * level for i in range(len(sizes))]
        fixed |= over


@pytest.mark.parametrize("sizes", [[10, 500, 3, 40, 0], [100, 100, 100], [1, 1, 10_000], [0, 0]])
def test_targets_match_repeated_pouring(spark, sizes):
    frame = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, size bigint")
    got = [r.target for r in source_targets(frame).orderBy("source").collect()]
    assert got == pytest.approx(poured(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3))


def test_mix_meets_targets_and_reruns_agree(make_docs):
    docs = make_docs(["word " * (i % 23) for i in range(900)])
    rows = mix_table(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 22 for s, t in target.items())
    assert sorted(map(str, rows)) == sorted(map(str, mix_table(docs.repartition(7)).collect()))
    copies = Counter(r.doc_id for r in mixed(docs).collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in rows)


def test_shards_match_the_mixture(make_docs):
    docs = make_docs([f"text {i}" for i in range(203)])
    rows = shard_table(docs, 8).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.source, r.shard] += 1
    assert len(rows) == 203 and {len(s) for s in slots.values()} == {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source in ("a", "b", None):
        own = [mixture[source, shard] for shard in range(8)]
        assert max(own) - min(own) <= 2


def test_copies_are_parted(make_docs):
    docs = make_docs([f"text {i}" for i in range(80)])
    thrice = docs.unionByName(docs).unionByName(docs)
    shards = defaultdict(set)
    rows = stratified_shards(thrice, "doc_id", "source", 8, part_copies=True).select("doc_id", "shard").collect()
    for r in rows:
        shards[r.doc_id].add(r.shard)
    assert len(rows) == 240 and sum(map(len, shards.values())) > 2.3 * 80
    again = stratified_shards(thrice.repartition(5), "doc_id", "source", 8, part_copies=True).select("doc_id", "shard")
    assert sorted(again.collect()) == sorted(rows)


def test_odd_rows(odd_docs):
    again = odd_docs.unionByName(odd_docs)
    assert mix_table(again).count() == shard_table(again, 8).count() == 18
    assert mixed(odd_docs).columns == odd_docs.columns
    cut = stratified_shards(again.withColumnRenamed("rank", "shard"), "doc_id", "source", 3)
    assert cut.columns[-2:] == ["_shard", "slot"] and cut.count() == 18
    empty = odd_docs.limit(0)
    assert mix_table(empty).count() == mixed(empty).count() == shard_table(empty, 8).count() == 0
