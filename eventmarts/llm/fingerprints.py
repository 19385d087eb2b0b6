"""Fingerprints of documents as a homomorphic multiset hash.

A document is a multiset of paragraphs (lines).  Each has a wide vector of hashed
numbers, and the vectors are summed modulo powers of two: the order of paragraphs
does not matter, and adding or removing one adds or subtracts its vector.  The
first numbers are hashes of the whole paragraph and tell documents apart.  The
others count short pieces of its sentences in hashed cells, so documents that share
some text have correlated fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 4  # of 32 bits, from whole paragraphs
CELLS, CELL_BITS, CELLS_PER_NUMBER = 96, 20, 3
NUMBERS = CELLS // CELLS_PER_NUMBER
PIECE = "[^.!?]{1,24}[.!?]*"  # counted from the beginning of a sentence, so an insertion moves no other sentence


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, an array of numbers, for every text; NULL is empty.

    The keys must tell the rows apart.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("paragraph"))
    # From here on there are only hashes, however long a paragraph is.
    hashed = lines.select(
        *keys,
        F.xxhash64("paragraph", F.lit(1)).alias("a"),
        F.xxhash64("paragraph", F.lit(2)).alias("b"),
        F.transform(F.regexp_extract_all("paragraph", F.lit(PIECE), F.lit(0)), lambda piece: F.pmod(F.xxhash64(piece), F.lit(CELLS))).alias("cells"),
    )
    # The first piece of a paragraph, or the lack of any, carries the hashes of the whole.
    pieces = hashed.select(*keys, "a", "b", F.posexplode_outer("cells").alias("place", "cell"))
    halves = [h for c in ("a", "b") for h in (F.col(c).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(c, 32))]
    lanes = [F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, h).otherwise(0)) for h in halves]
    counts = [
        F.sum(
            F.when(F.col("cell") == CELLS_PER_NUMBER * n, 1)
            .when(F.col("cell") == CELLS_PER_NUMBER * n + 1, 1 << CELL_BITS)
            .when(F.col("cell") == CELLS_PER_NUMBER * n + 2, 1 << 2 * CELL_BITS)
            .otherwise(0)
        )
        for n in range(NUMBERS)
    ]
    return pieces.groupBy(*keys).agg(
        F.array(*[x.bitwiseAND(0xFFFFFFFF) for x in lanes], *counts).alias("fingerprint")
    )


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of two documents' paragraphs together, or with ``sign=-1`` of the first without the second's."""
    return F.transform(
        F.arrays_zip(a.alias("a"), b.alias("b")),
        lambda x, i: F.when(i < LANES, (x["a"] + sign * x["b"]).bitwiseAND(0xFFFFFFFF)).otherwise(x["a"] + sign * x["b"]),
    )


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal digits, 8 for each number of 32 bits and 15 for the others."""
    return F.concat_ws("", F.transform(fingerprint, lambda x, i: F.lpad(F.lower(F.hex(x)), F.when(i < LANES, 8).otherwise(15), "0")))


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are by their fingerprints: 1 if equal, else the correlation of the counts of pieces, 0 at least.

    Logarithms keep one piece that is repeated over and over from outweighing the others.
    """
    mask = (1 << CELL_BITS) - 1

    def cells(fingerprint: Column) -> Column:
        return F.flatten(
            F.transform(
                F.slice(fingerprint, LANES + 1, NUMBERS),
                lambda x: F.array(*[F.log1p(F.shiftright(x, k * CELL_BITS).bitwiseAND(mask)) for k in range(CELLS_PER_NUMBER)]),
            )
        )

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    def product(x: Column, y: Column) -> Column:
        return total(F.zip_with(x, y, lambda p, q: p * q)) * CELLS - total(x) * total(y)

    x, y = cells(a), cells(b)
    scale = F.sqrt(product(x, x) * product(y, y))
    return F.when(a == b, 1.0).when(scale > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), product(x, y) / scale))).otherwise(0.0)
