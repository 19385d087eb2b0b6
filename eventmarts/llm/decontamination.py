"""Finding passages of benchmark items in documents.

The items' windows of ten consecutive words go into one Aho-Corasick automaton;
each document is scanned once, and the hits are mapped back to its own characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts.llm.text import split_words, with_text_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPAN = {"start": T.IntegerType(), "end": T.IntegerType(), "first_word": T.IntegerType(), "words": T.IntegerType()}
FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.LongType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(k, t) for k, t in SPAN.items()]))),
]
ARROW = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.struct([(k, pa.int32()) for k in SPAN]))]


def item_windows(text: str | None, window: int) -> set[str]:
    """The item's windows, each word between single blanks; a shorter item is one window."""
    words = [w.decode("latin-1") for w in split_words(text)]
    return {f" {' '.join(words[i : i + window])} " for i in range(max(1, len(words) - window + 1))} if words else set()


def _blocks(items: DataFrame, window: int, block_chars: int) -> Iterator[dict[str, list[int]]]:
    """Windows and the items that hold them, about ``block_chars`` characters of windows at a time."""
    found: dict[str, list[int]] = {}
    size = 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        for w in item_windows(text, window):
            size += len(w) * (w not in found)
            found.setdefault(w, []).append(item_id)
        if size >= block_chars:
            yield found
            found, size = {}, 0
    yield found


def _scanner(windows: dict[str, list[int]], again: bool) -> Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]:
    """Scan for one block of windows; ``again`` if the rows hold the hits of earlier blocks."""

    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        automaton = ahocorasick.Automaton()
        for w, ids in windows.items():
            automaton.add_word(w, (len(w), w.count(" ") - 1, ids))
        if windows:
            automaton.make_automaton()

        def one(text: str | None, items: list[int], spans: list[dict[str, int]]) -> tuple:
            words = split_words(text)
            line = f" {b' '.join(words).decode('latin-1')} "
            hits = list(automaton.iter(line)) if windows else []
            if not hits:
                return len(words), sum(s["words"] for s in spans), items, spans
            blanks = [m.start() for m in re.finditer(" ", line)]
            hit = bytearray(len(words))
            for s in spans:
                hit[s["first_word"] : s["first_word"] + s["words"]] = b"\1" * s["words"]
            for end, (size, n, _) in hits:
                first = bisect_left(blanks, end - size + 1)
                hit[first : first + n] = b"\1" * n
            places = [m.span() for m in WORD.finditer(text)]
            runs = [m.span() for m in re.finditer(b"\1+", hit)]
            spans = [
                {"start": places[a][0], "end": places[b - 1][1], "first_word": a, "words": b - a} for a, b in runs
            ]
            ids = {i for _, (_, _, found) in hits for i in found if i is not None}
            return len(words), sum(hit), sorted(ids.union(items)), spans

        def compute(part: pa.RecordBatch) -> list[pa.Array]:
            texts = part.column("text").to_pylist()
            earlier = [part.column(c).to_pylist() if again else [[]] * len(texts) for c in ("items", "spans")]
            return [pa.array(c, t) for c, t in zip(zip(*map(one, texts, *earlier)), ARROW)]

        return compute

    return prepare


def mark_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, block_chars: int = 1 << 24) -> DataFrame:
    """Add to each document what it shares with the items ``(item_id, text)``.

    New columns: ``n_words``; ``n_hit``, its words inside an occurrence of any
    window of ``window`` consecutive item words (an item with fewer words is one
    window); ``items``, the sorted ids of the items with such a window; and
    ``spans``, the stretches of hit words, with their character offsets in the
    text and their place among its words.  Documents without words, and all
    documents if no item has words, get zeros and empty lists.  Repeated items
    count once.  Input columns of these names are replaced.

    The automaton is shipped to the tasks, so a large set of items is taken in
    blocks of ``block_chars`` characters of windows, each with a scan of its own.
    """
    for k, block in enumerate(_blocks(items, window, block_chars)):
        docs = with_text_columns(docs, _scanner(block, k > 0), FIELDS)
    return docs
