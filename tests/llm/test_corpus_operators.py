"""The corpus operators against plain Python versions, on made-up texts with odd rows."""

from __future__ import annotations

import itertools
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from eventmarts.llm import (
    backoff,
    decontamination,
    fingerprints,
    licences,
    near_duplicates,
    pieces,
    quality,
    repeated_lines,
    toxicity,
    url_rules,
)
from eventmarts.llm.text import slices, word_arrays

ODD = [None, "", " \n ", "é", "Ünïcode 漢字 \U0001f600 x", "a " * 30000, "\x00\x7f--"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(SMALL))


def by_id(df, *columns):
    rows = df.collect()
    found = {r[0]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in rows}
    assert len(found) == len(rows)
    return found


def test_licence_places_match_a_word_by_word_search(make_docs, prose):
    texts = [
        *ODD,
        "Under the GNU General Public License, or the gnu-general public\nLICENSE. cc by? CC-BY!",
        "mit License mit license license mit, Apache. License",
        prose(40) + " Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "Permission is hereby granted to any person obtaining a copy",
    ]
    found = by_id(
        licences.scan_licences(make_docs(texts)), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels"
    )
    phrases = {t.text: t.label for t in licences.PHRASES}
    for i, text in enumerate(texts):
        w = words_of(text)
        places = [(k, v) for p, v in phrases.items() for k in range(len(w)) if " ".join(w[k : k + len(p.split())]) == p]
        starts = [k for k, _ in places]
        expected = (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert found[i][:5] == (*expected, ",".join(sorted({v for _, v in places})))
    assert found[len(ODD) + 2][5] == "mit" and found[len(ODD) + 3][5] == ""


def test_changed_licence_statements_are_found(make_docs, prose):
    # Made-up variants: words added, left out or replaced, at the edges of a text and within one.
    texts = [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of this software",
        prose(30) + " can redistribute it and/or modify it under the GNU General Public License as published by the"
        " Free Software Foundation" + prose(9),
        "Redistribution and use in source and binary forms, with or without any modification, are all permitted provided"
        " that the following three conditions are met",
        "Redistribution and use in source or binary forms, with or without modification, are permitted provided that the"
        " following conditions are met",
        "permission is hereby granted free of charge " + prose(40),
    ]
    found = by_id(licences.scan_licences(make_docs(texts)), "labels", "score")
    assert [found[i][0] for i in range(5)] == ["mit", "gpl", "bsd", "", ""]
    assert all(0.8 <= found[i][1] <= 1 for i in range(3)) and found[4][1] == 0


def test_licences_of_no_documents(make_docs):
    assert licences.scan_licences(make_docs([])).collect() == []


def test_url_rules_match_trying_every_rule(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.net/en/a": "block", "com/x": "allow", "b.com/": "block"}
    hosts = ["net", "example.net", "M.Example.NET", "anexample.net", "b.com", "a.b.com", "com", ""]
    paths = ["", "/", "/en", "/en/", "/en/a", "/en/ab?q=/x", "/x#/en/", "/X", "?x", "/x/" + "y" * 300]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] * 3 + [None, "", "no scheme/net/", "://", "x://net/://com/x"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    table = spark.createDataFrame([*rules.items(), ("net/", "allow")], "rule string, verdict string")
    found = by_id(url_rules.judge_urls(pages, table), "host", "path", "rule", "verdict")
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.translate(SMALL)
        fit = [
            r
            for r in rules
            if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])
        ]
        rule = max(fit, key=len, default=None)
        assert found[i] == (host, path, rule, rules.get(rule, "allow")), url


def test_urls_without_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert by_id(url_rules.judge_urls(pages, none), "rule", "verdict") == {1: (None, "allow")}


def test_overlap_matches_comparing_all_windows(make_docs, prose, spark):
    items = [prose(25), prose(12), "Short item here", None, "", prose(10)]
    items.append(items[0])
    texts = [
        *ODD,
        prose(8) + items[0].upper() + prose(30),
        prose(5) + " ".join(items[0].split()[3:16]) + " " + "Short, ITEM\nhere!" + prose(5),
        " ".join(items[1].split()[:9]),
        items[5] + items[5],
        "short item hereafter",
    ]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    for block_chars in (1 << 24, 100):  # one automaton, several automata
        rows = by_id(
            decontamination.mark_overlaps(make_docs(texts), table, block_chars=block_chars), "n_words", "n_hit", "items", "spans"
        )
        for i, text in enumerate(texts):
            w = words_of(text)
            hit, ids = set(), set()
            for item_id, item in enumerate(items):
                v = words_of(item)
                n = min(10, len(v))
                windows = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if n else set()
                for k in range(len(w)):
                    if tuple(w[k : k + n]) in windows:
                        hit |= set(range(k, k + n))
                        ids.add(item_id)
            assert rows[i][:3] == (len(w), len(hit), sorted(ids))
            assert sum(len(words_of(text[s.start : s.end])) for s in rows[i][3]) == len(hit)


def jaccard(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (words_of(a), words_of(b)))
    return len(a & b) / len(a | b) if a and b else 0.0


@pytest.mark.parametrize("block_rows", [256, 4])
def test_similar_classes_match_comparing_all_pairs(make_docs, prose, block_rows):
    base = [[prose(12) for _ in range(10)] for _ in range(4)]
    texts = [*ODD, "é", "few words", "Few, words!"]
    for b in base:
        texts += [" ".join(b)] * 2 + [" ".join([*b[:k], prose(3), *b[k:]]) for k in range(0, 10, 2)]
        texts += [" ".join(b[:5] + [prose(12) for _ in range(5)])]
    texts += [" ".join(prose(12) for _ in range(8)) for _ in range(20)]
    found = by_id(near_duplicates.similar_classes(make_docs(texts), block_rows=block_rows), "class_id", "n_links")
    linked = {i: {j for j in range(len(texts)) if j != i and jaccard(texts[i], texts[j]) >= 0.8} for i in range(len(texts))}
    for i in range(len(texts)):
        group, new = {i}, {i}
        while new:
            new = set().union(*(linked[j] for j in new)) - group
            group |= new
        assert found[i] == (min(group), len(linked[i])), i


def test_similar_classes_of_no_documents(make_docs):
    assert near_duplicates.similar_classes(make_docs([])).collect() == []


def test_repeated_lines_go_from_all_texts_but_one(make_docs, prose):
    passage = prose(60)
    varied = passage.split()
    varied[50] = "changed"
    own = [[prose(20), prose(7)] for _ in range(8)]
    texts = [*ODD]
    texts += ["\n".join([own[k][0], passage, own[k][1]]) for k in range(4)]
    texts += ["\n".join([own[4][0], " ".join(varied)]), "Page 17 of 20 printed\n" + own[5][0], own[6][0] + "\nPage 3 of 9 printed"]
    texts += ["\n".join([own[7][0], own[7][0]])] * 3
    found = by_id(repeated_lines.drop_repeated_lines(make_docs(texts), min_texts=2), "text", "n_dropped")
    n = len(ODD)
    assert [found[i][0] for i in range(n)] == ODD
    assert sum(found[i][1] for i in range(n, n + 5)) == 4 and sum(found[i][1] for i in (n + 5, n + 6)) == 1
    for i in range(n, n + 7):
        kept = found[i][0].split("\n")
        assert len(kept) == len(texts[i].split("\n")) - found[i][1]
        assert set(kept) >= {x for x in texts[i].split("\n") if x in [*itertools.chain(*own)]}
    assert all(found[i] == (texts[i], 0) for i in range(n + 7, n + 10))  # equal texts count as one


def test_facts_stay_and_footers_go(make_docs, prose):
    report = "the company said on monday that its revenue for the past year had grown by {} per cent"
    facts = [f"Born in {y} in Leeds" for y in (1901, 1955, 1988)] + [report.format(n) for n in ("ten", "twelve", "ninety")]
    copies = [f"{prose(9)}\nSold for 5 pounds"] * 60 + [f"{prose(9)}\nSold for 7 pounds"]
    footers = [f"{prose(9)}\nPage {k} of the yearly report" for k in range(200)]
    texts = [f"{prose(9)}\n{fact}" for fact in facts] + copies
    found = by_id(repeated_lines.drop_repeated_lines(make_docs([*texts, *footers])), "text", "n_dropped")
    assert all(found[k] == (text, 0) for k, text in enumerate(texts))
    left = [found[len(texts) + k] for k in range(200)]
    assert sum(n for _, n in left) == 199
    assert all(text == footers[k].split("\n")[0] for k, (text, n) in enumerate(left) if n)


def test_rows_of_numbers_are_no_template(make_docs):
    # Made-up table rows, times and phone numbers.
    rows = ["12 34 56", "7 8 9", "-7 8 9", "7 8.9", "2024-01-02 10:00:00", "2024-01-03 11:30:05", "+1 555 0100 22", "+1 555 0199 37"]
    rows += [" ".join(map(str, range(k, k + 16))) for k in (0, 100)] + ["0 1 2 3 4 5 6 7 8 9 10 11 12 13 14 99"]
    rows += ["total of north 1 2 3 4 5 6 7 8 9", "total of north 1 2 3 4 5 6 7 8 0"]
    texts = [f"{row}\n{'abcdefghijklm'[k]}" for k, row in enumerate(rows)]
    found = by_id(repeated_lines.drop_repeated_lines(make_docs(texts)), "text", "n_dropped")
    assert found == {k: (text, 0) for k, text in enumerate(texts)}
    found = by_id(repeated_lines.drop_repeated_lines(make_docs(["12 34 56\na", "12 34 56\nb", "7 8 9\nc"])), "n_dropped")
    assert found[0] + found[1] == 1 and found[2] == 0


def test_short_lines_recur_too(make_docs, prose):
    own = [prose(9) for _ in range(6)]
    lines = ["Read more", "read more >", "Log", "Log", "Page 3", "Page 4"]
    found = by_id(repeated_lines.drop_repeated_lines(make_docs([f"{a}\n\n{b}" for a, b in zip(lines, own)])), "text", "n_dropped")
    assert [found[k][1] + found[k + 1][1] for k in (0, 2, 4)] == [1, 1, 0]
    assert all(found[k][0] == (f"\n{b}" if found[k][1] else f"{lines[k]}\n\n{b}") for k, b in enumerate(own))


def test_pieces_decode_to_the_text(make_docs, prose):
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*ODD, "two  blanks ", "\n\nline\tbreaks\r\n", "literal ▁ mark", prose(50), "x" * 5000]
    coded = pieces.encode(make_docs(texts), vocabulary)
    found = by_id(pieces.decode(coded, vocabulary), "decoded", "n_ids", "ids")
    score = lambda ids: sum(vocabulary.score[i] for i in ids)
    for i, text in enumerate(texts):
        assert found[i][0] == (text or "") and found[i][1] == len(found[i][2])
    place = {p: i for i, p in enumerate(vocabulary.text) if p}

    def best(text):  # every way to cut a short text
        if not text:
            return 0.0
        return max((vocabulary.score[place[text[:k]]] + best(text[k:]) for k in range(1, len(text) + 1) if text[:k] in place), default=-1e9)

    encoder = pieces.Encoder(vocabulary)
    for text in ("hello", "thereof it", "unlikely"):
        assert score(encoder.encode(text)) == pytest.approx(best(" " + text))


def test_pieces_can_leave_the_text_out(make_docs):
    vocabulary = pieces.load_pieces()
    docs = make_docs([*ODD, "some more words"])
    short = pieces.encode(docs, vocabulary, keep_text=False)
    assert short.columns == [c for c in docs.columns if c != "text"] + ["ids", "n_ids"]
    assert by_id(short, "ids") == by_id(pieces.encode(docs, vocabulary), "ids")


def test_rating_a_large_batch_needs_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"word{i * k % 997}" for k in range(300)) for i in range(2000)]})
    assert batch.nbytes > 3 << 20
    tracemalloc.start()
    for part in slices(batch, "text"):
        quality.style(word_arrays(part.column("text")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_fingerprints_ignore_order_and_add_up(spark, make_docs, prose):
    a, b, c = ("\n".join(prose(9) for _ in range(6)) for _ in range(3))
    texts = [a, b, a + "\n" + b, "\n".join([*a.split("\n")[::-1]]), a + "\n" + c, None, ""]
    rows = fingerprints.fingerprints(make_docs(texts), ["doc_id"])
    found = by_id(rows, "fingerprint")
    assert found[0] == found[3] != found[1] and found[5] == found[6]
    pair = spark.createDataFrame([(found[0], found[1], found[2])], "a array<long>, b array<long>, both array<long>")
    got = pair.select(
        fingerprints.combine(pair.a, pair.b).alias("sum"),
        fingerprints.combine(pair.both, pair.b, -1).alias("less"),
        fingerprints.likeness(pair.a, pair.a).alias("same"),
        fingerprints.likeness(pair.a, pair.both).alias("part"),
        fingerprints.likeness(pair.a, pair.b).alias("other"),
    ).first()
    assert got["sum"] == found[2] and got["less"] == found[0]
    assert got["same"] == 1 and got["part"] > 0.4 > got["other"] >= 0


def test_half_a_text_is_half_alike_also_on_one_long_line(spark, prose):
    line = " ".join(prose(12)[:-1] for _ in range(60_000))  # no sentence ends; some megabytes
    texts = [line, line[: len(line) // 2] + line[::-1][: len(line) // 2], "x" * 400 + "y" * 400, "x" * 400 + "z" * 400]
    short = prose(30)[:-1]
    texts += [short, short[: len(short) // 2] + " " + prose(15), "漢字仮名交じり文" * 9 + "一二三四五" * 14, "漢字仮名交じり文" * 9 + "六七八九十" * 14]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = by_id(fingerprints.fingerprints(docs, ["doc_id"]), "fingerprint")
    pairs = spark.createDataFrame([(i, found[i], found[i + 1]) for i in range(0, len(texts), 2)], "i long, a array<long>, b array<long>")
    alike = by_id(pairs.select("i", fingerprints.likeness(pairs.a, pairs.b).alias("alike")), "alike")
    assert all(0.2 < x < 0.9 for x in alike.values()), alike


def test_backoff_scores_match_counting(make_docs, prose):
    texts = [*ODD, *(prose(30) for _ in range(12)), "alone", prose(3)]
    counts = {}
    for text in texts:
        w = words_of(text)
        for i in range(len(w)):
            for n in range(4):
                if i + 1 >= n:
                    g = tuple(w[i + 1 - n : i + 1])
                    counts[g] = counts.get(g, 0) + 1
    for chunk_bytes in (8 << 20, 500):
        found = by_id(backoff.backoff_scores(make_docs(texts), chunk_bytes=chunk_bytes), "n_words", "log_score")
        for i, text in enumerate(texts):
            w, total = words_of(text), 0.0
            for k in range(len(w)):
                top = min(3, k + 1)
                n = next(n for n in range(top, 0, -1) if n == 1 or counts[tuple(w[k + 1 - n : k + 1])] >= 2)
                g = tuple(w[k + 1 - n : k + 1])
                total += np.log(counts[g] / counts[g[:-1]]) + (top - n) * np.log(0.4)
            assert found[i] == (len(w), pytest.approx(total, rel=1e-5, abs=1e-6))


def test_ngram_totals_pass_32_bits():
    keys, counts = np.array([5, 9], np.uint64), [np.array([3_000_000_000, 1]), np.array([1 << 31, 2])]
    asked = pa.table(
        {
            "chunk": [0, 1],
            "part": [0, 0],
            "n": [2, 2],
            "keys": [backoff._pack(keys)] * 2,
            "counts": [backoff._planes(c) for c in counts],
        }
    )
    for totals in backoff._answer(asked).column("totals").to_pylist():
        assert backoff._from_planes(totals).tolist() == [3_000_000_000 + (1 << 31), 3]


def test_quality_is_learned_from_disagreeing_labellers(make_docs, prose):
    # Made-up junk: lists, repeats, shouting and symbols.
    good = ["\n".join("The " + prose(12).lower() + " It is of the " + prose(8).lower() for _ in range(4)) for _ in range(60)]
    junk = [" | ".join(prose(1) for _ in range(40)) for _ in range(6)]
    junk += [" ".join(w for w in prose(12).split() for _ in range(8)) for _ in range(6)]
    junk += ["!! ".join(prose(40).upper().split()) for _ in range(6)]
    docs = make_docs([*ODD[:3], *good, *junk])
    found = by_id(quality.rate_quality(docs, quality.fit_quality(docs)), "keep")
    assert not any(found[i] for i in range(3))
    assert all(found[i] for i in range(3, 63)) and sum(found[i] for i in range(63, 81)) <= 1
    none = make_docs([])
    assert quality.rate_quality(none, quality.fit_quality(none)).collect() == []


def test_toxicity_learns_pairs_of_terms(spark, make_docs, prose):
    # Made-up data: the label is 1 where both of two words stand, which no sum of weights tells.
    texts = [prose(20) + a + b for a in (" zig", " zag") for b in (" pim", " pam") for _ in range(150)]
    toxic = [int(("zig" in t) == ("pim" in t)) for t in texts]
    docs = make_docs([*texts, *ODD])
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    scores = by_id(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, steps=400)), "score")
    right = [(scores[i] >= 0.5) == bool(toxic[i]) for i in range(0, len(texts), 3)]
    assert np.mean(right) > 0.9 and all(0 <= scores[i] <= 1 for i in scores)
    no_labels = toxicity.fit_toxicity(docs, labels.limit(0))
    assert set(by_id(toxicity.score_toxicity(docs, no_labels), "score").values()) == {0.5}


def test_toxicity_without_frequent_terms_is_the_share_of_toxic_texts(spark, make_docs):
    docs = make_docs([f"{chr(97 + i) * 9}" for i in range(8)])
    for toxic in (0, 1):
        labels = spark.createDataFrame([(i, toxic) for i in range(8)], "doc_id long, toxic int")
        scores = set(by_id(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), "score").values())
        assert len(scores) == 1 and abs(scores.pop() - toxic) < 0.1


def test_pipeline_stages_keep_the_columns(spark, prose):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema.simpleString() == docs.schema.simpleString(), name
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert 0 < corpus_pipeline.run(spark, folder).count() <= docs.count()


def test_licence_places_of_a_repeated_id_add_up(spark):
    docs = spark.createDataFrame([(1, "the MIT License"), (1, "the MIT License"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licences.scan_licences(docs).collect()}
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["base_labels"]) == (3, 2, 1, "mit")
    assert (found[2]["n_words"], found[2]["n_base"], found[2]["first_word"], found[2]["labels"]) == (0, 0, None, "")
