"""Encoding text with the pieces of a SentencePiece model, and decoding it.

An Aho-Corasick automaton reports every piece that ends at a position; one pass
over the text keeps the best score up to each position.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventmarts.llm.text import lists, with_text_columns

BLANK = "▁"  # stands for a blank in the model's pieces
CACHED = 1 << 17  # encoded words that a task remembers, about 30 MB
UNKNOWN_PENALTY = 10.0  # below the least piece score, for a character spelled in bytes


class Pieces(NamedTuple):
    """A model's vocabulary; its size is fixed by the model."""

    text: list[str | None]  # by id, with real blanks; None for control symbols and bytes
    score: list[float]
    byte: list[int]  # ids of the 256 byte pieces


def load_pieces(path: str | None = None) -> Pieces:
    """Read a model with byte fallback; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(sp.get_piece_size())
    special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i) for i in ids]
    return Pieces(
        [None if s else sp.id_to_piece(i).replace(BLANK, " ") for i, s in zip(ids, special)],
        [sp.get_score(i) for i in ids],
        [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
    )


class Encoder:
    """Finds the pieces with the best total score for a text."""

    def __init__(self, pieces: Pieces):
        self.automaton = ahocorasick.Automaton()
        for i, (p, s) in enumerate(zip(pieces.text, pieces.score)):
            if p:
                self.automaton.add_word(p, (len(p), s, i))
        self.automaton.make_automaton()
        self.byte = pieces.byte
        self.unknown = min(pieces.score) - UNKNOWN_PENALTY
        # No piece goes on over a blank after another character, so such places can be cut.
        if any(p and re.search(r"[^ ] |\n", p) for p in pieces.text):
            raise ValueError("the model has pieces of several words")
        self.cut = re.compile(r" *[^ \n]+| +|\n").findall
        self.known: dict[str, list[int]] = {}

    def best(self, text: str) -> list[int]:
        """One pass over the text; characters that no piece covers are spelled in bytes."""
        n = len(text)
        score, back = [0.0] + [-np.inf] * n, [(0, -1)] * (n + 1)
        done = 0
        for end, (size, s, piece) in self.automaton.iter(text):
            end += 1
            while done < end - 1:  # close the positions before this one
                done += 1
                if (spelled := score[done - 1] + self.unknown) > score[done]:
                    score[done], back[done] = spelled, (1, -1)
            if (new := score[end - size] + s) > score[end]:
                score[end], back[end] = new, (size, piece)
        while done < n:
            done += 1
            if (spelled := score[done - 1] + self.unknown) > score[done]:
                score[done], back[done] = spelled, (1, -1)
        ids: list[int] = []
        while n:
            size, piece = back[n]
            ids += [piece] if piece >= 0 else [self.byte[b] for b in reversed(text[n - 1].encode())]
            n -= size
        return ids[::-1]

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        known = self.known
        for word in self.cut(f" {text}") if text else ():
            found = known.get(word)
            if found is None:
                if len(known) >= CACHED:
                    known.clear()
                found = self.best(word)
                if len(word) < 64:
                    known[word] = found
            ids += found
        return ids


def encode(docs: DataFrame, pieces: Pieces, keep_text: bool = True) -> DataFrame:
    """Add ``ids``, the text as piece ids, and ``n_ids``; without ``keep_text`` the text is left out.

    As SentencePiece does, a blank is put before the text.  An empty or NULL
    text has no ids.  Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def prepare():
        encoder = Encoder(shared.value)

        def compute(part: pa.RecordBatch) -> list[pa.Array]:
            found = [np.array(encoder.encode(t), np.int32) for t in part.column("text").to_pylist()]
            count = np.array([len(f) for f in found])
            return [lists(np.concatenate(found), count), pa.array(count)]

        return compute

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_ids", T.LongType())]
    return with_text_columns(docs, prepare, fields, keep_text=keep_text)


def decode(rows: DataFrame, pieces: Pieces, name: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for as column ``name``; control symbols stand for nothing, NULL for no ids."""
    shared = rows.sparkSession.sparkContext.broadcast(pieces)
    schema = T.StructType([f for f in rows.schema.fields if f.name.lower() != name.lower()] + [T.StructField(name, T.StringType())])

    def run(batches):
        spelled = np.array([(p or "").encode() for p in shared.value.text], object)
        for b, i in enumerate(shared.value.byte):
            spelled[i] = bytes([b])
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = spelled[ids.flatten().to_numpy()], np.cumsum(np.array(ids.value_lengths().fill_null(0)))
            texts = [b"".join(flat[a:b]).decode(errors="replace")[1:] for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, schema.names[:-1]), pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(run, schema)
