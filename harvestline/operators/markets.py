"""Prices by market: retail margins, comparison with markets nearby, and one key for renamed markets."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.functions import per_kg_price
from harvestline.functions.numeric import pct_change

EARTH_KM = 6371.0
#: Width of the tiles in which markets are compared, in search distances.
TILE = 4
#: Markets and months that are compared at once.
BLOCK, MONTHS = 256, 512
#: Words that say what kind of place a market is, not which one.
PLACE_WORDS = ("central", "lorry", "main", "market", "new", "night", "old", "park")


def _kg_quotes(prices: DataFrame) -> DataFrame:
    """Quotes with a per-kg price, a market, a commodity and a date."""
    quotes = prices.select("market_id", "commodity", "date", "pricetype", per_kg_price(F.col("price"), F.col("unit")).alias("price_per_kg"))
    return quotes.dropna(subset=["market_id", "commodity", "date", "price_per_kg"])


def retail_margin(prices: DataFrame) -> DataFrame:
    """Every retail quote beside the latest wholesale price of its market and commodity, on or before its date.

    The wholesale price is the mean of that day's quotes. Quotes are first reduced
    to one row per market, commodity and day, and only these rows are put in order;
    each retail quote then looks up its own day. A market with very many quotes
    thus never needs more than one row per day in a task.
    """
    quotes = _kg_quotes(prices)
    day = ["market_id", "commodity", "date"]
    wholesale = F.avg(F.when(F.col("pricetype") == "Wholesale", F.col("price_per_kg")))
    days = quotes.where(F.col("pricetype").isin("Retail", "Wholesale")).groupBy(*day).agg(wholesale.alias("price"))
    so_far = Window.partitionBy("market_id", "commodity").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quoted = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    latest = days.withColumn("latest", F.last(quoted, ignorenulls=True).over(so_far)).select(
        *day, F.col("latest.date").alias("wholesale_date"), F.col("latest.price").alias("wholesale_price"))
    retail = quotes.where(F.col("pricetype") == "Retail").select(*day, F.col("price_per_kg").alias("retail_price"))
    return retail.join(latest, day, "left").select(
        *day, "retail_price", "wholesale_date", "wholesale_price", pct_change(F.col("retail_price"), F.col("wholesale_price")).alias("margin_pct"))


def market_positions(prices: DataFrame) -> DataFrame:
    """Each market's most frequent pair of latitude and longitude; of equals, the smallest."""
    placed = prices.dropna(subset=["market_id", "latitude", "longitude"]).groupBy("market_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), "latitude", "longitude")).alias("best")
    return placed.groupBy("market_id").agg(best).select("market_id", "best.latitude", "best.longitude")


def sphere_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance over a sphere with the radius of the earth, in km."""
    half = lambda x, y: F.pow(F.sin(F.radians(x - y) / 2), 2)
    chord = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def markets_nearby(positions: DataFrame, within_km: float) -> DataFrame:
    """Pairs ``market_id``, ``neighbour_id`` of different markets at most ``within_km`` apart, in both directions.

    Markets fall into cubes of that size in space, so a neighbour lies in the same
    cube or in one that touches it, also across the date line and at the poles.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cube = [F.floor(x * EARTH_KM / within_km).alias(c) for c, x in (("cx", F.cos(lat) * F.cos(lon)), ("cy", F.cos(lat) * F.sin(lon)), ("cz", F.sin(lat)))]
    placed = positions.select("market_id", "latitude", "longitude", *cube)
    steps = F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip((x, y, z), "xyz", strict=True)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    around = placed.withColumn("step", F.explode(steps)).select(
        F.col("market_id").alias("neighbour_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        *[(F.col(c) + F.col(f"step.{s}")).alias(c) for c, s in (("cx", "x"), ("cy", "y"), ("cz", "z"))])
    close = sphere_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= within_km
    return placed.join(around, ["cx", "cy", "cz"]).where((F.col("market_id") != F.col("neighbour_id")) & close).select("market_id", "neighbour_id")


def _compact_blocks(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Indices of ``points`` in blocks of at most ``size``, halved across their widest side so that each lies close together."""
    blocks, open_ = [], [np.arange(len(points))] if len(points) else []
    while open_:
        some = open_.pop()
        if len(some) <= size:
            blocks.append(some)
            continue
        side = int(np.argmax(np.ptp(points[some], axis=0)))
        order = some[np.argsort(points[some, side], kind="stable")]
        open_ += [order[: len(order) // 2], order[len(order) // 2 :]]
    return blocks


def _sums_nearby(points: np.ndarray, home: np.ndarray, lines: np.ndarray, months: np.ndarray, prices: np.ndarray, n_months: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For every price of a market in ``home``, the sum and the number of that month's prices of the other markets within ``reach``.

    ``lines`` gives the market of each price as a place in ``points`` and is sorted.
    Blocks of markets that are close together are compared as a whole first. Prices
    are only ever added, so a large one leaves no rounding error where it is no neighbour.
    """
    around, count = np.zeros(len(prices)), np.zeros(len(prices))
    starts = np.searchsorted(lines, np.arange(len(points) + 1))
    blocks = [part[chosen] for part in (np.flatnonzero(home), np.flatnonzero(~home)) for chosen in _compact_blocks(points[part], BLOCK)]
    middles = np.array([points[b].mean(axis=0) for b in blocks])
    radii = np.array([np.sqrt(((points[b] - m) ** 2).sum(axis=1).max()) for b, m in zip(blocks, middles, strict=True)])
    entries = [np.concatenate([np.arange(starts[i], starts[i + 1]) for i in b]) for b in blocks]
    owners = [np.repeat(np.arange(len(b)), starts[b + 1] - starts[b]) for b in blocks]
    for first in range(0, n_months, MONTHS):
        width = min(MONTHS, n_months - first)
        now = [(months[e] >= first) & (months[e] < first + width) for e in entries]
        for t, block in enumerate(blocks):
            if not home[block[0]] or not now[t].any():
                continue
            total = np.zeros((len(block), 2 * width))
            apart = np.sqrt(((middles - middles[t]) ** 2).sum(axis=1))
            for s in np.flatnonzero(apart <= (reach + radii + radii[t]) * (1 + 1e-9)):
                owner, entry = owners[s][now[s]], entries[s][now[s]]
                month, price = months[entry] - first, prices[entry]
                finite = np.isfinite(price)
                table = np.zeros((len(blocks[s]), 2 * width))
                table[owner, month], table[owner, width + month] = np.where(finite, price, 0.0), 1.0
                if s != t and apart[s] + radii[s] + radii[t] < reach * (1 - 1e-9):
                    near = np.ones((len(block), len(blocks[s])))
                    total += table.sum(axis=0)
                else:
                    gaps = sum((points[block, k][:, None] - points[blocks[s], k]) ** 2 for k in range(3))
                    near = (gaps <= reach * reach).astype(float)
                    if s == t:
                        np.fill_diagonal(near, 0.0)
                    total += near @ table
                for i in np.flatnonzero(~finite):
                    total[near[:, owner[i]] > 0, month[i]] += price[i]
            owner, entry = owners[t][now[t]], entries[t][now[t]]
            around[entry], count[entry] = total[owner, months[entry] - first], total[owner, width + months[entry] - first]
    return around, count


def _compare_nearby(reach: float) -> Callable[[pa.Table], pa.Table]:
    """The neighbours' prices for the home markets of one tile and commodity; a row holds all months of a market."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        points = np.column_stack([rows[c].to_numpy() for c in "xyz"])
        prices = pa.concat_arrays(rows["prices"].chunks).flatten()
        lines = np.repeat(np.arange(len(points)), pa.compute.list_value_length(rows["prices"]).to_numpy())
        dates = prices.field("month")
        known, months = np.unique(dates.cast(pa.int32()).to_numpy(), return_inverse=True)
        home = rows["home"].to_numpy()
        around, count = _sums_nearby(points, home, lines, months, prices.field("price").to_numpy(), len(known), reach)
        kept = np.flatnonzero(home[lines])
        markets = rows.select(["market_id", "commodity"]).take(pa.array(lines[kept]))
        n = count[kept].astype(np.int64)
        mean = pa.array(around[kept] / np.maximum(n, 1), mask=n == 0, from_pandas=False)
        return pa.table([*markets.columns, dates.take(pa.array(kept)), prices.field("price").take(pa.array(kept)), pa.array(n), mean],
                        ["market_id", "commodity", "month", "price", "n_neighbours", "neighbour_price"])

    return compare


def nearby_market_gap(prices: DataFrame, within_km: float = 100.0) -> DataFrame:
    """Each market's monthly wholesale price against the mean price of the markets around it.

    Pairs of neighbours are never written out: their number grows with the square of
    how densely markets lie. Space is cut into tiles some times as wide as
    ``within_km``. Each tile gets, per commodity, the monthly prices of its own markets
    and of those around it, and adds up the neighbours' prices in memory.
    """
    monthly = _kg_quotes(prices).where(F.col("pricetype") == "Wholesale").select(
        "market_id", "commodity", F.trunc("date", "month").alias("month"), "price_per_kg").repartition("market_id", "commodity").groupBy(
        "market_id", "commodity", "month").agg(F.avg("price_per_kg").alias("price"))
    series = monthly.groupBy("market_id", "commodity").agg(F.collect_list(F.struct("month", "price")).alias("prices"))

    lat, lon = F.radians("latitude"), F.radians("longitude")
    reach = 2 * EARTH_KM * math.sin(min(within_km / (2 * EARTH_KM), math.pi / 2))  # straight through the earth
    side = TILE * within_km
    tile = lambda shift: F.struct(*[F.floor((F.col(c) + s * within_km) / side).alias(c) for c, s in zip("xyz", shift, strict=True)])
    placed = market_positions(prices).select("market_id", (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
                                             (EARTH_KM * F.sin(lat)).alias("z")).withColumn("own", tile((0, 0, 0)))
    corners = F.array_distinct(F.array(*[tile(shift) for shift in itertools.product((-1, 1), repeat=3)]))
    around = placed.withColumn("tile", F.explode(corners)).join(placed.select(F.col("own").alias("tile")).distinct(), "tile", "left_semi")
    tiles = around.select("market_id", "x", "y", "z", "tile", (F.col("tile") == F.col("own")).alias("home"))
    found = series.join(tiles, "market_id").groupBy("tile", "commodity").applyInArrow(
        _compare_nearby(reach), "market_id long, commodity string, month date, price double, n_neighbours long, neighbour_price double")
    return found.withColumn("gap_pct", pct_change(F.col("price"), F.col("neighbour_price")))


def _core_name(name: Column) -> Column:
    """A market's name in lower case, without quotes, accents' case and words for the kind of place."""
    words = F.split(F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_join(F.filter(words, lambda w: ~w.isin(*PLACE_WORDS)), " ")


def market_identity(prices: DataFrame, within_km: float = 2.0, most_edits: float = 0.34) -> DataFrame:
    """One ``market_key`` for every market id, equal for the ids a market had before and after it was renamed.

    A market continues another one if it lies within ``within_km`` of it, was first
    quoted after the other's last quote, and their names, without words such as
    "market", differ in at most the share ``most_edits`` of their letters. Of several
    such predecessors the most recent counts, and each has one successor at most.
    ``market_key`` is the id of the first market of the chain. Returns also the
    latest name, the first and last date quoted, and the predecessor.
    """
    known = prices.where(F.col("market_id").isNotNull()).groupBy("market_id").agg(
        F.max_by("market", F.struct("date", "market")).alias("market"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    before = known.select(F.col("market_id").alias("neighbour_id"), F.col("market").alias("old_name"), F.col("last_date").alias("old_last"))
    pairs = markets_nearby(market_positions(prices), within_km).join(known, "market_id").join(before, "neighbour_id")
    new, old = _core_name(F.col("market")), _core_name(F.col("old_name"))
    alike = (F.length(new) > 0) & (F.levenshtein(new, old) <= most_edits * F.greatest(F.length(new), F.length(old)))
    links = pairs.where((F.col("first_date") > F.col("old_last")) & alike)
    links = links.groupBy("market_id", "first_date").agg(F.max(F.struct("old_last", "neighbour_id")).alias("old")) \
        .groupBy(F.col("old.neighbour_id").alias("previous_id")).agg(F.min(F.struct("first_date", "market_id")).alias("new")) \
        .select(F.col("new.market_id").alias("market_id"), "previous_id")
    chain = known.join(links, "market_id", "left").withColumn("market_key", F.coalesce("previous_id", "market_id")).checkpoint()
    while True:  # each step doubles the length of the chains that are resolved
        further = chain.select(F.col("market_id").alias("market_key"), F.col("market_key").alias("earlier"))
        moved = chain.join(further, "market_key").checkpoint()
        chain = moved.withColumn("market_key", F.col("earlier")).drop("earlier")
        if moved.where("market_key <> earlier").isEmpty():
            return chain.select("market_id", "market_key", "market", "first_date", "last_date", "previous_id")
