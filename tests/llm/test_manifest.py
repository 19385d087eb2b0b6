"""Proofs of a data set's rows against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eventmarts.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes, fan_out):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + fan_out])) for i in range(0, len(found[-1]), fan_out)])
    return found


@pytest.mark.parametrize("fan_out", [2, 3])
def test_proofs_lead_to_the_root(spark, fan_out):
    # Made-up rows: one large group, single rows, a NULL group, repeated keys and rows, NULL values.
    rows = [(i, "en", f"text {i}") for i in range(700)] + [(5, "en", "text 5"), (5, "en", "other"), (3, "fr", None)]
    rows += [(None, "", "x"), (9, "", ""), (1, None, "ü"), (2, None, None), (7, "é", "7"), (8, "z", "8")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("theirs"))
    table = docs.withColumn("leaf", manifest.row_digest("doc_id", "lang", "text"))
    proved = manifest.with_proofs(table, "leaf", "doc_id", "lang", keep=["text"], fan_out=fan_out)
    found = sorted(
        tuple(map(str, r))
        for r in proved.select("doc_id", "text", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    )

    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, sha("".join(map(part, r))), r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([x[2] for x in sorted(groups[g], key=lambda x: x[:3])], fan_out) for g in order]
    top = levels([t[-1][0] for t in trees], fan_out)
    expected = []
    for k, (g, tree) in enumerate(zip(order, trees)):
        for i, (_, _, leaf, r) in enumerate(sorted(groups[g], key=lambda x: x[:3])):
            others = []
            for level, at in [(v, i // fan_out**d) for d, v in enumerate(tree[:-1])] + [(v, k // fan_out**d) for d, v in enumerate(top[:-1])]:
                run = at // fan_out * fan_out
                others += [x for j, x in enumerate(level[run : run + fan_out], run) if j != at]
            expected.append(tuple(map(str, (r[0], r[2], leaf, tree[-1][0], top[-1][0], sha("".join(others)), top[-1][0]))))
    assert found == sorted(expected)


def test_a_changed_row_leads_elsewhere_and_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "doc_id long, lang string")
    table = docs.withColumn("leaf", manifest.row_digest("doc_id"))
    proved = manifest.with_proofs(table, "leaf", "doc_id", "lang")
    changed = manifest.folded(manifest.row_digest(F.col("doc_id") + 1), F.col("proof"))
    assert proved.where(changed == F.col("root")).count() == 0
    assert manifest.with_proofs(table.limit(0), "leaf", "doc_id", "lang").count() == 0
