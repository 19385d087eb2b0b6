"""How many pairs of users are near each other and share a group, at each of several runs.

The pairs grow with the square of how densely users live, so they never leave the
task that finds them.  The earth is cut into cubes.  A cube gets each user who is in
it or close to it at any run, once, with all their places and groups; its task counts
the pairs whose user with the lower id is inside the cube at that run.  A cube
with very many users is dealt over several tasks, each with two parts of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.functions.geo import EARTH_RADIUS_KM

CUBE_SIDE = 8  # in radiuses
USERS = 100_000  # of a cube in one part
PAIRS = 1 << 19  # looked at together
MARGIN_KM = 1e-6  # more than rounding can move a point

CUBE = ["i", "j", "k", "part", "other"]


def _lists(column: pa.ChunkedArray, place: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The items of a column of struct lists: the place of each one's row, and the fields."""
    lists = pa.concat_arrays(column.chunks)
    items = lists.flatten()
    fields = {f.name: items.field(f.name).to_numpy(zero_copy_only=False) for f in items.type}
    return np.repeat(place, lists.value_lengths().to_numpy(zero_copy_only=False)), fields


class _Cube:
    """The users of one task, numbered by ascending id."""

    def __init__(self, users: pa.Table, key: tuple[int, ...], runs: int, radius_km: float):
        ids = users["user_id"].to_numpy()
        order = np.argsort(ids)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.bucket = ids[order], users["bucket"].to_numpy()[order]
        self.cube, self.split = np.array(key[:3]), key[3] != key[4]
        self.runs, self.radius, self.side = runs, radius_km, CUBE_SIDE * radius_km
        self.chord = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))

        user, f = _lists(users["places"], place)
        self.at = np.full((runs, len(ids), 3), np.nan)
        self.at[f["run"], user] = np.column_stack([f["x"], f["y"], f["z"]])
        for run in range(1, runs):
            stays = np.isnan(self.at[run, :, 0])
            self.at[run, stays] = self.at[run - 1, stays]

        user, f = _lists(users["groups"], place)
        _, group, members = np.unique(f["id"], return_inverse=True, return_counts=True)
        self.n_groups = len(members)
        links = user * self.n_groups + group
        order = np.argsort(links)
        self.links, self.group, self.since = links[order], group[order], f["run"][order]
        self.size = np.bincount(user, minlength=len(ids))
        self.start = np.cumsum(self.size) - self.size
        # Users without a common bit share no group; the largest groups have different bits.
        rank = np.empty(self.n_groups, np.uint64)
        rank[np.argsort(-members)] = np.arange(self.n_groups)
        self.bit = np.uint64(1) << (rank[self.group] % np.uint64(64))

    def near(self, a: np.ndarray, b: np.ndarray, run: int) -> np.ndarray:
        apart = self.at[run, a] - self.at[run, b]
        return np.einsum("ij,ij->i", apart, apart) <= self.chord**2

    def counted_here(self, a: np.ndarray, b: np.ndarray, run: int) -> np.ndarray:
        """Whether this task, and no other, counts the pair at this run."""
        inside = (np.floor(self.at[run, np.minimum(a, b)] / self.side) == self.cube).all(axis=1)
        return inside & (self.bucket[a] != self.bucket[b]) if self.split else inside

    def shared_since(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first run at which both are in a common group; the number of runs if there is none."""
        if not len(a):
            return np.empty(0, np.int64)
        fewer = self.size[a] <= self.size[b]
        a, b = np.where(fewer, a, b), np.where(fewer, b, a)
        size = self.size[a]
        first = np.cumsum(size) - size
        link = np.arange(size.sum()) + np.repeat(self.start[a] - first, size)
        wanted = np.repeat(b * self.n_groups, size) + self.group[link]
        found = np.minimum(np.searchsorted(self.links, wanted), len(self.links) - 1)
        both = np.where(self.links[found] == wanted, np.maximum(self.since[link], self.since[found]), self.runs)
        return np.minimum.reduceat(both, first)

    def first_time(self, a: np.ndarray, b: np.ndarray, since: np.ndarray, run: int) -> int:
        """How many of the pairs were at no earlier run both near and in a common group."""
        n = 0
        for before in reversed(range(run)):
            shared = since <= before
            n += len(a) - np.count_nonzero(shared)
            a, b, since = a[shared], b[shared], since[shared]
            apart = ~self.near(a, b, before)
            a, b, since = a[apart], b[apart], since[apart]
        return n + len(a)

    def candidates(self, run: int):
        """Pairs that may be near and share a group, a bounded number at a time, each pair once."""
        bits = np.bitwise_or.reduceat(np.where(self.since <= run, self.bit, np.uint64(0)), self.start)
        users = np.nonzero((bits != 0) & ~np.isnan(self.at[run, :, 0]))[0]
        if len(users) < 2:
            return
        # Points are no further apart on a plane than in space: strips as wide as the radius, sorted along them.
        up = (self.cube + 0.5) / np.linalg.norm(self.cube + 0.5)
        across = np.cross(up, np.eye(3)[np.argmin(np.abs(up))])
        across /= np.linalg.norm(across)
        reach = self.radius + MARGIN_KM
        strip = np.floor(self.at[run, users] @ across / reach)
        along = self.at[run, users] @ np.cross(up, across)
        along -= along.min()
        length = along.max() + 3 * reach
        line = (strip - strip.min()) * length + along
        order = np.argsort(line)
        users, line = users[order], line[order]
        bits = bits[users]
        # Later ones in the same strip, and those beside it in the next.
        own = np.arange(len(users))
        first = np.concatenate([own + 1, np.searchsorted(line, line + length - reach)])
        stop = np.concatenate([np.searchsorted(line, line + reach, "right"), np.searchsorted(line, line + length + reach, "right")])
        ends = np.cumsum(stop - first)
        for low in range(0, int(ends[-1]), PAIRS):
            high = min(low + PAIRS, int(ends[-1]))
            k = np.arange(np.searchsorted(ends, low, "right"), np.searchsorted(ends, high) + 1)
            k = np.repeat(k, np.diff(np.minimum(ends[k], high), prepend=low))
            a, b = k % len(users), np.arange(low, high) - ends[k] + stop[k]
            common = (bits[a] & bits[b]) != 0
            yield users[a[common]], users[b[common]]

    def count(self, met: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per run: pairs that have not met before it, those in no earlier run, and those that meet next."""
        pairs, fresh, meet = (np.zeros(self.runs, np.int64) for _ in range(3))
        for run in range(self.runs):
            for a, b in self.candidates(run):
                here = self.near(a, b, run)
                a, b = a[here], b[here]
                here = self.counted_here(a, b, run)
                a, b = a[here], b[here]
                since = self.shared_since(a, b)
                here = since <= run
                pairs[run] += np.count_nonzero(here)
                fresh[run] += self.first_time(a[here], b[here], since[here], run)
        # Pairs that have met are few: they are taken off again.
        a, b = (np.searchsorted(self.ids, met[c].to_numpy()) for c in ("a", "b"))
        after, since = met["run"].to_numpy(), self.shared_since(a, b)
        for run in range(self.runs):
            here = (since <= run) & self.near(a, b, run) & self.counted_here(a, b, run)
            meet[run] = np.count_nonzero(here & (after == run))
            here &= after < run
            pairs[run] -= np.count_nonzero(here)
            fresh[run] -= self.first_time(a[here], b[here], since[here], run)
        return pairs, fresh, meet


def count_encounters(users: DataFrame, met: DataFrame, runs: int, radius_km: float) -> DataFrame:
    """``run, pairs, fresh, meet`` for runs 0 to ``runs - 1`` that have pairs.

    ``users`` holds one row per ``user_id`` with ``places`` (``run, x, y, z``: where they
    are in km from that run on) and ``groups`` (``id, run``: joined before that run),
    neither empty; it is read several times.  ``met`` holds pairs ``a < b`` once, with the last ``run``
    before they met (-1: none).  ``pairs`` counts those within the radius who share a
    group and have not met, ``fresh`` those of them in no earlier run, and ``meet``
    those who meet before the next run.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    side, reach = CUBE_SIDE * radius_km, radius_km + MARGIN_KM

    def cubes(x):
        return F.sequence(F.floor((x - reach) / side), F.floor((x + reach) / side))

    def around(p):
        return F.flatten(
            F.transform(
                cubes(p["x"]),
                lambda i: F.flatten(
                    F.transform(cubes(p["y"]), lambda j: F.transform(cubes(p["z"]), lambda k: F.struct(i.alias("i"), j.alias("j"), k.alias("k"))))
                ),
            )
        )

    dealt = users.withColumn("cube", F.explode(F.array_distinct(F.flatten(F.transform("places", around))))).select("*", "cube.*").drop("cube")
    crowded = dealt.groupBy("i", "j", "k").count().where(F.col("count") > USERS).withColumn("parts", F.ceil(F.col("count") / USERS)).drop("count")
    dealt = dealt.join(F.broadcast(crowded), ["i", "j", "k"], "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("user_id"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = dealt.withColumn("with", other).withColumns({"part": F.least("bucket", "with"), "other": F.greatest("bucket", "with")}).drop("with", "parts")

    where = dealt.select("user_id", *CUBE)
    together = met.join(where.withColumnRenamed("user_id", "a"), "a").join(where.withColumnRenamed("user_id", "b"), ["b", *CUBE])
    together = together.select("a", "b", "run", *[F.col(c).alias(f"{c}_met") for c in CUBE])

    def count(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        found = _Cube(left, tuple(k.as_py() for k in key), runs, radius_km).count(right)
        return pa.table(dict(zip(("run", "pairs", "fresh", "meet"), (np.arange(runs), *found))))

    # A fixed number of partitions: the sides are small, the work on them is not.
    partitions = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(partitions, *keys).groupBy(*keys) for side, keys in ((dealt, CUBE), (together, [f"{c}_met" for c in CUBE])))
    counts = left.cogroup(right).applyInArrow(count, "run long, pairs long, fresh long, meet long")
    return counts.groupBy("run").agg(*[F.sum(c).alias(c) for c in ("pairs", "fresh", "meet")])


__all__ = ["count_encounters"]
