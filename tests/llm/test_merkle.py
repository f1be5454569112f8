"""The manifest's digests, proofs and root, against a tree that is built in one piece."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.rows import documents
from tripstack.llm.merkle import deliver, folded, merkle_manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
digest = lambda text: sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def tree(leaves):
    """The root, and per leaf the siblings' digests before and after, level by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, place in zip(proofs, at):
            run = place // 16 * 16
            proof.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
        at = [place // 16 for place in at]
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def manifest_of(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(sources[name])]) for name in names]
    root, above = tree([t[0] for t in trees])
    return root, sorted((known[2], subroot, tuple(proof + up)) for name, (subroot, proofs), up in zip(names, trees, above)
                        for known, proof in zip(sorted(sources[name]), proofs))


def check(found, rows):
    root, want = manifest_of(rows)
    assert {r.root for r in found} == {root}
    assert sorted((r.leaf, r.subroot, tuple(map(tuple, r.proof))) for r in found) == want


def test_trees_of_all_sizes(spark):
    chooser = random.Random(8)
    sizes = {"hot": 4200, None: 257, "": 256, "é": 17, "z": 16, "Z": 1, "𝄞": 2, "￿": 33, **{f"s{i}": 1 for i in range(12)}}
    rows = [(source, chooser.choice(["en", None]), chooser.choice(["", None, "tide ö"])) for source, n in sizes.items() for _ in range(n)]
    chooser.shuffle(rows)
    docs = spark.createDataFrame([(i - 50, text, lang, source, 7) for i, (source, lang, text) in enumerate(rows)],
                                 documents(spark, [""]).schema).repartition(7)
    found = merkle_manifest(docs, COLUMNS).collect()
    check(found, docs.collect())


def test_missing_and_repeated_ids_extra_columns_and_no_documents(spark):
    docs = documents(spark, ["a", None, "b" * 200_000], source=None)
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None))).withColumns({"tree": F.lit(1), "place": F.lit("x")})
    found = merkle_manifest(docs, COLUMNS, carried=("tree", "place")).collect()
    check(found, docs.collect())
    assert all(r.tree == 1 and r.place == "x" for r in found)
    assert merkle_manifest(docs.limit(0), COLUMNS).count() == 0


def test_proofs_lead_to_the_root_and_notice_changes(spark):
    found = merkle_manifest(documents(spark, [f"text {i}" for i in range(300)]), COLUMNS)
    changed = F.when(F.col("doc_id") == 7, F.sha2(F.lit("x"), 256)).otherwise(F.col("leaf"))
    rows = found.select("doc_id", (folded("leaf", "proof") == F.col("root")).alias("whole"),
                        (folded(changed, "proof") == F.col("root")).alias("changed")).collect()
    assert all(r.whole for r in rows) and [r.doc_id for r in rows if not r.changed] == [7]


def test_nodes_are_done_after_their_children():
    received = deliver([str(i) for i in range(40)], 2)
    assert list(received) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert received[1, 2] == [str(i) for i in range(32, 40)] and len(received[2, 0]) == 3
