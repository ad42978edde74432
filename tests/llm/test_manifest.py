"""The Merkle manifest against a plain recursive tree."""

import hashlib
import zlib

from pyspark.sql import functions as F

from tripmart.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])


def plain_tree(leaves):
    """Top of the tree, and the siblings that each leaf meets on its way there."""
    nodes, siblings = [(value, [place]) for place, value in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[at:at + 3] for at in range(0, len(nodes), 3)]
        for run in runs:
            for value, below in run:
                for place in below:
                    siblings[place].append("".join(other for other, rest in run if rest is not below))
        nodes = [(digest(*[value for value, _ in run]), sum((below for _, below in run), [])) for run in runs]
    return nodes[0][0], siblings


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(*row)))
        trees[name] = plain_tree([leaf(*row) for row in groups[name]])
    root, above = plain_tree([trees[name][0] for name in names])
    return root, [(row[0], leaf(*row), trees[name][0], digest(*below, *upper))
                  for name, upper in zip(names, above) for row, below in zip(groups[name], trees[name][1])]


def test_proofs_match_a_plain_tree(spark, tmp_path):
    rows = [(i, f"site{i % 7 if i % 3 else 0}", "aa", i, f"line {i}\nline é") for i in range(150)]
    rows += [(200, None, None, None, None), (201, None, "aa", 0, ""), (None, "site1", "aa", 3, "no id"),
             (202, "alone", "aa", 4, "one\n"), (203, "Ähre", "aa", 4, "x"), (7, "site1", "aa", 7, "same id"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    root, want = expected(rows)
    found = manifest.verified_documents(spark, str(tmp_path)).collect()
    assert sorted([(row.doc_id, row.leaf, row.subroot, row.proof_sha256) for row in found], key=str) == sorted(want, key=str)
    assert {row.root for row in found} == {root}
    damaged = {leaf(*row) for row in rows if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and "\n" in (row[4] or "")}
    assert {row.leaf for row in found if not row.verified} == damaged

    # Blocks of three nodes lead through many rounds to the same proofs; columns with the operator's own names don't disturb it.
    columns = [F.col(name) for name in docs.columns]
    leaves = docs.select("doc_id", "source", manifest.digest_of(*columns).alias("digest"), F.lit(1).alias("tree"), F.lit("x").alias("root"))
    small = manifest.with_proofs(leaves, "digest", "source", "doc_id", depth=1)
    again = small.select("doc_id", "digest", "subroot", manifest.siblings_digest(F.col("proof")), "tree",
                         manifest.folded(F.col("digest"), F.col("proof")), "root").collect()
    assert sorted(map(tuple, again), key=str) == sorted([(*row, 1, root, root) for row in want], key=str)


def test_empty_and_single_tables(spark):
    leaves = spark.createDataFrame([(1, "a", "d1")], "doc_id long, source string, leaf string")
    assert [(row.subroot, row.root, row.proof) for row in manifest.with_proofs(leaves, "leaf", "source", "doc_id").collect()] == [("d1", "d1", [])]
    assert manifest.with_proofs(leaves.where("false"), "leaf", "source", "doc_id").count() == 0
