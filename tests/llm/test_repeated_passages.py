"""Removal of repeated passages against a search for every string, and suffix arrays against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmarts.llm import jobs, repeated_passages


def by_hand(rows, length):
    seen, found = {}, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        strings = [data[s : s + length] for s in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for s, string in enumerate(strings):
            if seen.get(string, i) < i:
                gone[s : s + length] = b"\1" * length
        for string in strings:
            seen.setdefault(string, i)
        edges = [k for k in range(len(data) + 1) if (k > 0 and gone[k - 1]) != (k < len(data) and bool(gone[k]))]
        found.append((i, len(data), bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return sorted(found)


@pytest.mark.parametrize("length, chunk_bytes", [(50, 16 << 20), (50, 9000), (12, 9000)])
def test_each_string_of_an_earlier_document_goes(spark, prose, length, chunk_bytes):
    # Made-up texts: copies, copies with changed letters, shared passages, runs of one letter, NUL, odd and long ones.
    draw = random.Random(length)
    passages = [prose(20) for _ in range(12)]
    texts = [" ".join(draw.choice([prose(12), draw.choice(passages)]) for _ in range(draw.randrange(6))) for _ in range(150)]
    texts += [t[: len(t) // 2] + "#" + t[len(t) // 2 + 1 :] for t in texts[:40]] + texts[20:60]
    texts += [None, None, "", "a" * 300, "b" + "a" * 200, "\0" * 120, "x" + "\0" * 90, "漢字é" * 40, "字é漢" * 40, passages[0][:49], passages[0][:50]]
    rows = [(7 * i - 100, t) for i, t in enumerate(texts)] + [(33, texts[0]), (33, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit(1), "chunk": F.lit("x")})
    left = repeated_passages.drop_repeated_passages(docs, length, chunk_bytes)
    found = sorted((r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in left.collect())
    assert found == by_hand(rows, length)


def test_long_texts_are_cut_across_slices(spark, monkeypatch):
    letters = np.random.default_rng(1).integers(97, 123, 2_300_000).astype(np.uint8).tobytes().decode()
    rows = [(1, letters), (2, "-" + letters[1_040_000:1_060_000] + "-" + letters[-70:]), (3, letters)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.kept.decode(), [tuple(s) for s in r.removed]) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert found == {1: (letters, []), 2: ("--", [(1, 20001), (20002, 20072)]), 3: ("", [(0, 2_300_000)])}


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.drop_repeated_passages(docs).count() == 0


def test_maximal_repeats_have_all_places_and_no_longer_form():
    text = b"xabcabcay--abcabcaz--qabcq" * 2
    data, n, length = np.frombuffer(text, np.uint8), len(text), 3
    starts = np.arange(n - length + 1)
    left = np.where(starts > 0, data[starts - 1].astype(int), -1)
    order, depth, begin, end = repeated_passages.maximal_repeats(data, starts, np.full(len(starts), n), left, length)
    found = {text[order[b] : order[b] + d]: sorted(order[b : e + 1].tolist()) for d, b, e in zip(depth, begin, end)}
    expected = {}
    for a in range(n):
        for b in range(a + length, n + 1):
            places = [k for k in range(n) if text.startswith(text[a:b], k)]
            before = {text[k - 1] if k else -1 for k in places}
            after = {text[k + b - a] if k + b - a < n else -1 for k in places}
            if len(places) > 1 and len(before) > 1 and len(after) > 1:
                expected[text[a:b]] = places
    assert found == expected


def test_the_report_counts_bytes_and_runs(spark, tmp_path):
    passage = "0123456789" * 6
    spark.createDataFrame([(1, passage), (2, f"é{passage}-{passage}")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in jobs.unrepeated_passages(spark, str(tmp_path)).collect()}
    assert found == {1: (60, 0, 0), 2: (123, 120, 2)}
