"""Great-circle distance and the nearest city of a position.

Distances use the haversine formula on a sphere of radius 6371 km.  The
argument of ``asin`` is clamped to 1, since rounding can push it just above; a
NULL coordinate gives a NULL distance, never a clamped one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.session import materialize

EARTH_RADIUS_KM = 6371.0

# City tables of up to this many rows are carried into every task; events meet
# larger ones through cubes that are refined step by step (``_nearest_in_cubes``).
MAX_CITIES = 20_000

# Each step cuts a cube into 4 x 4 x 4; after six, its side is about 3 km.
CUBE_STEPS = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km between two positions given in degrees."""
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    dist = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    known = _col(lat1).isNotNull() & _col(lon1).isNotNull() & _col(lat2).isNotNull() & _col(lon2).isNotNull()
    return F.when(known, dist)


def _placed_cities(cities: DataFrame) -> DataFrame:
    """Cities with a position: ``city_id, city, lat, lon, timezone``."""
    tz = F.col("timezone") if "timezone" in cities.columns else F.lit(None).cast("string")
    return cities.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("city_id").cast("bigint"), "city", F.col("lat").cast("double"), F.col("lon").cast("double"), tz.alias("timezone")
    )


def city_table(cities: DataFrame) -> dict[str, np.ndarray] | None:
    """The city table as arrays sorted by ``city_id``, for labelling inside tasks; None if it is too large.

    At most ``MAX_CITIES + 1`` rows are ever fetched.  The table then travels
    with the task code, so events are labelled where they lie, with no join and
    no shuffle.
    """
    rows = _placed_cities(cities).limit(MAX_CITIES + 1).collect()
    if len(rows) > MAX_CITIES:
        return None
    rows.sort(key=lambda r: r["city_id"])
    return {
        "city_id": np.array([r["city_id"] for r in rows], dtype=np.int64),
        "city": np.array([r["city"] for r in rows], dtype=object),
        "timezone": np.array([r["timezone"] for r in rows], dtype=object),
        "lat": np.radians(np.array([r["lat"] for r in rows], dtype=np.float64)),
        "lon": np.radians(np.array([r["lon"] for r in rows], dtype=np.float64)),
    }


def nearest_labeller(table: dict[str, np.ndarray]):
    """A function from position arrays (degrees) to indexes into ``table`` (-1 without one).

    Haversine distances are computed for blocks of positions at a time, so
    memory stays bounded whatever the number of cities; ``argmin`` takes the
    first of equal distances, which is the lowest ``city_id``.  The function is
    a closure over numpy only, so it travels to Python workers by value.
    """
    radius = EARTH_RADIUS_KM
    la2 = table["lat"][None, :]
    lo2 = table["lon"][None, :]
    cos2 = np.cos(la2)
    n_cities = len(table["city_id"])
    block = max(1, 4_000_000 // max(1, n_cities))

    def label(lat_deg: np.ndarray, lon_deg: np.ndarray) -> np.ndarray:
        out = np.full(len(lat_deg), -1, dtype=np.int64)
        if n_cities == 0:
            return out
        idx = np.nonzero(~(np.isnan(lat_deg) | np.isnan(lon_deg)))[0]
        la1 = np.radians(lat_deg[idx])[:, None]
        lo1 = np.radians(lon_deg[idx])[:, None]
        for start in range(0, len(idx), block):
            a1, o1 = la1[start : start + block], lo1[start : start + block]
            h = np.sin((la2 - a1) / 2) ** 2 + np.cos(a1) * cos2 * np.sin((lo2 - o1) / 2) ** 2
            d = 2 * radius * np.arcsin(np.sqrt(np.minimum(1.0, h)))
            out[idx[start : start + block]] = np.argmin(d, axis=1)
        return out

    return label


def _cube(step: int, *at: Column) -> list[Column]:
    """Number of the cube of the given step that holds a point, on each axis."""
    side = 2 * EARTH_RADIUS_KM / 4**step
    return [F.least(F.floor((x + EARTH_RADIUS_KM) / side), F.lit(4**step - 1)).cast("int").alias(n) for n, x in zip("ijk", at)]


def _nearest_in_cubes(df: DataFrame, cities: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    """``nearest_city`` for a city table of any size.

    Only cubes that hold a row of ``df`` are looked at.  A cube takes over the
    cities of the larger cube around it, except those whose least distance from
    it is more than the greatest distance of another city: they are nearest to
    none of its points.  The last cubes have a few cities each, and the rows are
    compared with those of their own cube.
    """
    taken = set(df.columns)
    keys = [next(f"{n}{'_' * u}" for u in range(1, 99) if f"{n}{'_' * u}" not in taken) for n in "ijk"]
    known = F.col(lat).isNotNull() & F.col(lon).isNotNull()  # least() passes over a NULL
    own = [F.when(known, n) for n in _cube(CUBE_STEPS, *unit_vector_km(F.col(lat).cast("double"), F.col(lon).cast("double")))]
    keyed = df.withColumns(dict(zip(keys, own)))
    used = keyed.select(*[F.col(k).alias(n) for k, n in zip(keys, "ijk")]).where("i is not null and j is not null and k is not null").distinct()
    used = materialize(used, "used-cubes")
    axes = ["x", "y", "z"]
    points = _placed_cities(cities).withColumns(dict(zip(axes, unit_vector_km("lat", "lon"))))
    near = points.withColumns({n: F.lit(0) for n in "ijk"})
    for step in range(1, CUBE_STEPS + 1):
        side = 2 * EARTH_RADIUS_KM / 4**step
        inner = used.select(*[F.shiftright(n, 2 * (CUBE_STEPS - step)).alias(f"{n}_in") for n in "ijk"]).distinct()
        inner = inner.withColumns({n: F.shiftright(f"{n}_in", 2) for n in "ijk"})
        low = [F.col(f"{n}_in") * side - EARTH_RADIUS_KM for n in "ijk"]
        gaps = [F.greatest(a - F.col(x), F.col(x) - a - side, F.lit(0.0)) for a, x in zip(low, axes)]
        spans = [F.greatest(F.abs(F.col(x) - a), F.abs(F.col(x) - a - side)) for a, x in zip(low, axes)]
        least, most = (F.sqrt(sum(d * d for d in ds)) for ds in (gaps, spans))
        cube = Window.partitionBy(*[f"{n}_in" for n in "ijk"])
        near = near.join(inner, ["i", "j", "k"]).withColumns({"least": least, "bound": F.min(most).over(cube)})
        near = near.where("least <= bound + 1e-6").select(*points.columns, *[F.col(f"{n}_in").alias(n) for n in "ijk"])
    city = F.struct("city_id", "city", "timezone", "lat", "lon")
    lists = near.groupBy(*[F.col(n).alias(k) for k, n in zip(keys, "ijk")]).agg(F.collect_list(city).alias("_near"))
    found = F.array_min(
        F.transform(
            "_near",
            lambda c: F.struct(haversine_km(lat, lon, c["lat"], c["lon"]).alias("km"), c["city_id"].alias("id"), c["city"].alias("city"), c["timezone"].alias("timezone")),
        )
    )
    out = keyed.join(lists, keys, "left").withColumn("_near", found)
    labels = {f"{prefix}zone_id": F.col("_near.id"), f"{prefix}city": F.col("_near.city"), f"{prefix}timezone": F.col("_near.timezone")}
    return out.withColumns(labels).select(*[c for c in df.columns if c not in labels], *labels)


def nearest_city(df: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon", prefix: str = "") -> DataFrame:
    """Add ``zone_id``, ``city`` and ``timezone`` of the city nearest to each row.

    Equidistant cities go to the lowest ``city_id``.  Rows with a NULL
    coordinate get NULLs.  The three columns may be given a ``prefix``.  The
    distances run in an Arrow-batched pandas UDF: Spark's built-in
    higher-order functions are evaluated row by row without code generation,
    which is dozens of times slower for a table of cities.  A table of more
    than ``MAX_CITIES`` is met through cubes instead, which a stream can't do.
    """
    table = city_table(cities)
    if table is None:
        if df.isStreaming:
            raise ValueError(f"a stream can be labelled with {MAX_CITIES} cities at most")
        return _nearest_in_cubes(df, cities, lat, lon, prefix)
    find = nearest_labeller(table)
    ids = np.append(table["city_id"], 0)
    names = np.append(table["city"], None)
    zones = np.append(table["timezone"], None)

    @F.pandas_udf("zone_id bigint, city string, timezone string")
    def label(lat_s: pd.Series, lon_s: pd.Series) -> pd.DataFrame:
        i = find(lat_s.to_numpy(dtype=np.float64, na_value=np.nan), lon_s.to_numpy(dtype=np.float64, na_value=np.nan))
        miss = i < 0
        i = np.where(miss, len(ids) - 1, i)
        zone = pd.Series(ids[i], dtype="Int64")
        zone[miss] = pd.NA
        return pd.DataFrame({"zone_id": zone, "city": names[i], "timezone": zones[i]})

    tmp = f"_{prefix}best"
    out = df.withColumn(tmp, label(F.col(lat).cast("double"), F.col(lon).cast("double")))
    return (
        out.withColumn(f"{prefix}zone_id", F.col(f"{tmp}.zone_id"))
        .withColumn(f"{prefix}city", F.col(f"{tmp}.city"))
        .withColumn(f"{prefix}timezone", F.col(f"{tmp}.timezone"))
        .drop(tmp)
    )


def local_time(ts: str | Column, timezone: str | Column) -> Column:
    """Wall-clock time in ``timezone`` of a UTC ``timestamp_ntz``; NULL without a zone."""
    tz = _col(timezone)
    return F.when(tz.isNotNull(), F.convert_timezone(F.lit("UTC"), tz, _col(ts)))


def unit_vector_km(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """Cartesian position in km of a point on the sphere (x, y, z)."""
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    return (
        EARTH_RADIUS_KM * F.cos(la) * F.cos(lo),
        EARTH_RADIUS_KM * F.cos(la) * F.sin(lo),
        EARTH_RADIUS_KM * F.sin(la),
    )
