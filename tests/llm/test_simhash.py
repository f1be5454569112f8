import random

import numpy as np
import xxhash

from tests.llm.rows import PROSE, documents
from tripstack.llm import simhash as module
from tripstack.llm.components import connected_components
from tripstack.llm.simhash import covering_masks, fingerprint, near_duplicate_groups, near_links


def brute_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_masks_cover_every_choice_of_differing_bits():
    masks = np.array(covering_masks(4)).astype(np.uint64)
    assert len(masks) == 31
    chooser = random.Random(5)
    for _ in range(5000):
        differing = np.uint64(sum(1 << i for i in chooser.sample(range(64), 4)))
        assert ((masks & differing) == 0).any()


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = PROSE[:9]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert fingerprint("  " + "\t ".join(words).upper(), 4) % 2 ** 64 == want
    assert fingerprint("Two WORDS", 4) % 2 ** 64 == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_links_connect_exactly_what_is_near(spark):
    chooser = random.Random(7)
    prints = set()
    for _ in range(30):
        one = chooser.getrandbits(64)
        for _ in range(chooser.choice([1, 2, 40])):
            prints.add(one)
            one ^= sum(1 << i for i in chooser.sample(range(64), chooser.choice([1, 3, 4, 5])))
    prints = sorted(int(np.uint64(p).astype(np.int64)) for p in prints)
    near = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) % 2 ** 64).bit_count() <= 4]
    links = [tuple(r) for r in near_links(spark.createDataFrame([(p,) for p in prints], "p long")).collect()]
    assert all(((a ^ b) % 2 ** 64).bit_count() <= 4 for a, b in links)
    assert brute_components(prints, links) == brute_components(prints, near)


def test_links_of_a_large_bucket_stay_few():
    prints = np.arange(2048, dtype=np.uint64)
    left, right = module._links_in_bucket(prints, 4)
    assert len(left) == 2047 and len(set(brute_components(prints.tolist(), zip(left.tolist(), right.tolist())).values())) == 1


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 301), (301, 300)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = brute_components({n for link in links for n in link}, links)
    assert found == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_documents(spark):
    text = " ".join(PROSE * 6)
    docs = documents(spark, [None, text, text + " end", " ", "something else entirely here", text.upper()], first_id=10)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs.union(docs.where("doc_id = 14"))).collect()}
    assert found == {10: 10, 13: 10, 11: 11, 12: 11, 15: 11, 14: 14}
    assert near_duplicate_groups(docs.limit(0)).count() == 0
