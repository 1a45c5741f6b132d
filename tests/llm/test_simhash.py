import numpy as np
import pytest
import xxhash

from strata.llm.components import connected_components
from strata.llm.simhash import near_duplicates, near_pairs_joined, simhash, without_near_duplicates


def groups_of(prints, max_bits):
    """Components by comparing every pair."""
    top = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(int(prints[i]) ^ int(prints[j])).count("1") <= max_bits and top[i] != top[j]:
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = [new if t == old else t for t in top]
    return top


def test_fingerprint_is_the_majority_of_shingle_hashes():
    shingles = ["a b c d", "b c d e", "c d e f"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert simhash(" A b\tc D\ne f ", 4) == want
    assert simhash("B c", 4) == xxhash.xxh64_intdigest("b c", 42)
    assert simhash(None, 4) == simhash(" \n", 4) == 0


@pytest.mark.parametrize("spread", [2, 6])
def test_tiles_find_all_links(monkeypatch, spread):
    monkeypatch.setattr("strata.llm.simhash.TILE_ROWS", 16)
    draw = np.random.default_rng(spread)
    seeds = draw.integers(0, 1 << 63, 12, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (200, spread), np.uint64), axis=1)
    prints = seeds[draw.integers(0, 12, 200)] ^ flips
    found, want = near_pairs_joined(prints, 4), groups_of(prints, 4)
    assert len(set(zip(found.tolist(), want))) == len(set(want)) == len(set(found.tolist()))


@pytest.mark.parametrize("group_rows", [4096, 8])
def test_groups_match_all_pairs_at_any_group_size(make_docs, monkeypatch, group_rows):
    monkeypatch.setattr("strata.llm.simhash.GROUP_ROWS", group_rows)
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in draw.integers(0, 50, 80)) for _ in range(30)]
    texts += [t + " end" * int(draw.integers(0, 6)) for t in texts for _ in range(4)] + [None, ""]
    rows = near_duplicates(make_docs(texts)).collect()
    want = groups_of([simhash(t, 4) for t in texts], 4)
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(want))


def test_odd_texts(odd_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert len(found) == odd_docs.count()
    assert found[0].fingerprint == "0" * 16 and found[2].component_id == 0 and found[4].component_id == 3
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found.values()}
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 90, 90: 90}
