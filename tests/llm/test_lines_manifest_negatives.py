"""Line removal, manifests and hard negatives against brute-force versions. All rows are made up for the tests."""

import hashlib
import math
import random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives as negatives
from marketlens.llm.line_dedup import LineRuns, remove_repeated_lines, without_repeats
from marketlens.llm.merkle_manifest import build_manifest, verify

SPACE = " \t\n\x0b\x0c\r"
DOCS = "doc_id long, text string, lang string, source string, n_chars int, hash string, start string, n_lines int"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def line_texts():
    draw = random.Random(7)
    pool = [f"Line number {i} of the pool" for i in range(40)] + ["short", "", "  ", "ÉCOLE Été longue", "nine char", "ten chars!"]
    texts = ["\n".join(draw.choice((str.upper, str, lambda x: f"\t{x} \r"))(draw.choice(pool)) for _ in range(draw.randint(1, 9))) for _ in range(80)]
    texts += [None, "", "\n", "\n\n", texts[0], "One line that stands twice\n" * 3, "word " * 30_000 + "\n" + texts[1], "Line number 1 of the pool\n" * 3000]
    return texts


def expected_lines(texts):
    owner, out = {}, {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner.setdefault(key(x), i) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def documents(spark, texts, **columns):
    draw = random.Random(1)
    rows = [(i, text, draw.choice(["en", "de", None, ""]), "s", len(text or ""), "x", "y", 3) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(3)


def found_lines(frame):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in frame.collect()}


def test_repeated_lines_leave_all_but_the_first_document(spark):
    texts = line_texts()
    assert found_lines(remove_repeated_lines(documents(spark, texts))) == expected_lines(texts)
    assert remove_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    long = "A line of some length"
    rows = [(1, long), (1, f"{long}\nAnother long line"), (2, f"{long}\nAnother long line\nend"), (None, long), (None, None)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.kept) for r in got) == [
        (0, 1, 0, ""), (0, 1, 0, long), (1, 1, 0, long), (1, 2, 0, rows[1][1]), (2, 3, 2, "end")]


def test_batches_are_merged_and_a_new_one_meets_all_runs(spark):
    texts = line_texts()
    docs, runs = documents(spark, texts), LineRuns(spark, f"lines_{uuid4().hex}", buckets=3)
    got = {}
    for low in range(0, len(texts), 10):
        batch = docs.where(F.col("doc_id").between(low, low + 9))
        got |= found_lines(without_repeats(batch, runs.add(batch)))
    assert got == expected_lines(texts)
    assert runs.spans() == [(0, 2), (3, 5), (6, 6), (7, 7), (8, 8)]
    again = LineRuns(spark, runs.name, buckets=3)  # picks up the stored runs
    again.add(docs.where("doc_id = 0"))
    assert again.spans() == [(0, 8), (9, 9)] and again.run((9, 9)).count() == 0


def test_stored_runs_are_merged_without_a_shuffle(spark):
    runs = LineRuns(spark, f"lines_{uuid4().hex}", buckets=4)
    docs = documents(spark, line_texts())
    runs.add(docs.where("doc_id < 40"))
    keys = runs.run((0, 0))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = keys.join(keys.select("hash", "check"), ["hash", "check"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of a list of digests, and the siblings of each up to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            run = nodes[own // 8 * 8 : own // 8 * 8 + 8]
            proofs[i].append(("".join(run[: own % 8]), "".join(run[own % 8 + 1 :])))
            at[i] = own // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf(r) for r in groups[lang]]) for lang in order]
    root, upper = tree([top for top, _ in trees])
    return {r["doc_id"]: (leaf(r), top, root, own + above)
            for lang, (top, proofs), above in zip(order, trees, upper) for r, own in zip(groups[lang], proofs)}


@pytest.mark.parametrize("langs", [["en"], ["en", "de", None, ""], [f"l{i}" for i in range(11)] + [None, "é", "Z"]])
def test_manifest_equals_trees_built_by_hand(spark, langs):
    draw = random.Random(2)
    rows = [{"doc_id": i * 3, "text": draw.choice([None, "", "Some text", "Zürich " * i]), "source": draw.choice(["a", None]),
             "lang": langs[0] if i < 70 else draw.choice(langs), "n_chars": draw.choice([None, i]), "leaf": "x", "group": 1} for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, leaf string, group int").repartition(4)
    changed = docs.withColumn("text", F.lower("text")).where("doc_id != 9")
    got = {r.doc_id: r for r in verify(build_manifest(docs), changed).collect()}
    expected = expected_manifest(rows)
    assert {i: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for i, r in got.items()} == expected
    same = {r["doc_id"] for r in rows if r["doc_id"] != 9 and (r["text"] or "").lower() == (r["text"] or "")}
    assert {i for i, r in got.items() if r.verified} == same
    assert got[9].folded_root is None and all(r.folded_root for i, r in got.items() if i != 9)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, text string, source string, lang string, n_chars int"
    assert verify(build_manifest(e := spark.createDataFrame([], schema)), e).count() == 0
    one = spark.createDataFrame([(1, "a", "b", "en", 1)], schema)
    only = verify(build_manifest(one), one).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == [] and only.verified
    repeated = spark.createDataFrame([(1, "a", "b", "en", 1)] * 20 + [(None, None, None, None, None)] * 3, schema)
    assert [r.verified for r in verify(build_manifest(repeated), repeated).collect()] == [True] * 23


def vectors(count, labels, draw):
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(labels)]
    rows = []
    for i in range(count):
        label = draw.randrange(labels)
        rows.append((i, label, [c / 3 + draw.gauss(0, 0.4) for c in centres[label % 2]]))
    same = [0.5] * 8
    rows += [(count + i, i % 2, same) for i in range(30)]  # one very common vector
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [], [1.0], [-1.0] * 8, [0.0] * 8, [1e300] * 8]
    return rows + [(count + 30 + i, draw.choice([0, 1]), v) for i, v in enumerate(odd)] + [(count + 50, None, same), (None, 1, same)]


def expected_negatives(rows, anchors, most=5):
    scaled = [(i, label, [math.floor(256 * min(x, 4096)) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, v in scaled:
        if a % anchors:
            continue
        scores = sorted(((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in scaled if i != a))
        for below, positive, _ in [s for s in scores if s[2] == label][:most]:
            window = [s for s in scores if s[2] != label and 80 * -below <= 100 * -s[0] <= 100 * -below]
            out |= {(a, positive, rank, i, -below, -s) for rank, (s, i, _) in enumerate(window[:most], 1)}
    return out


def test_hard_negatives_equal_sorting_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CELLS", 500)
    rows = vectors(300, 4, random.Random(4))
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<double>, slot int, span string")
    got = [tuple(r) for r in negatives.hard_negatives(frame.repartition(3), "vec_id % 9 = 0").collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(rows, 9) and len(got) > 100
    assert negatives.hard_negatives(frame.where("false"), "vec_id % 9 = 0").count() == 0
    assert negatives.hard_negatives(frame.where("label = 1"), "vec_id % 9 = 0").count() == 0
