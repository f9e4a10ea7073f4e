import random
import re

import pytest
import xxhash

from centrifuge.llm import simhash
from centrifuge.llm.components import component_labels
from tests.llm.corpus import ODD_TEXTS, documents, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_equal_brute_force(spark):
    base = prose(11, 900)
    near = [base + " extra" * i for i in range(12)] + [base.replace(" ", "  ", 50), base.upper()]
    texts = ODD_TEXTS + near + [prose(i, 60) for i in range(30)]
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = components(links, range(len(texts)))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert {i: r.component_id for i, r in found.items()} == expected


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_trie_join_finds_every_near_pair(spark, max_bits):
    rng = random.Random(max_bits)
    keys = {0, 2**64 - 1}
    while len(keys) < 1500:
        key = rng.choice(sorted(keys)[:50]) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 4)):
            key ^= 1 << rng.randrange(64)
        keys.add(key)
    signed = [k - 2**64 if k >= 2**63 else k for k in keys]
    links = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= max_bits]
    frame = spark.createDataFrame([(k,) for k in signed], "fingerprint bigint")
    found = {r.node: r.root for r in component_labels(simhash.near_fingerprints(frame, max_bits)).collect()}
    expected = components(links, signed)
    assert {k: found.get(k, k) for k in signed} == expected


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).selectExpr("id * 37 % 300 as x", "(id - 1) * 37 % 300 as y").selectExpr(
        "greatest(x, y) as a", "least(x, y) as b")
    labels = component_labels(chain).collect()
    assert len(labels) == 299 and {r.root for r in labels} == {0}


def test_one_document_of_a_group_stays(spark):
    copy, other = prose(1, 100), prose(2, 100)
    docs = documents(spark, [copy, other, copy, None, ""]).selectExpr("*", "'x' as fingerprint", "9 as component_id")
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3] and kept.columns == docs.columns
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
