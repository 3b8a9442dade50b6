"""Link near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random into two eight-dimensional spaces per table and
decoded to the nearest point of the E8 lattice in each. A vector enters the cell of its
two points and the neighbouring cells reached by its second-nearest points; vectors that
meet in a cell of any table are compared by cosine. The links found give the components,
and as every link lies inside a component, comparing each component's members counts all
links of a vector exactly once.

Equal vectors are compared once. Groups are compared in pairs of blocks of bounded size,
so a large group is spread over many tasks, and no pairs are written: a comparison
returns one link per vector or a count per vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, saved
from .components import components

TABLES = 12
WIDTH = 1.9  # of a lattice cell, against projections of variance 1
BLOCK = 2048
SHORTEST = np.array(
    [[*(x * (i == a) + y * (i == b) for i in range(8))]
     for a, b in combinations(range(8), 2) for x in (-1, 1) for y in (-1, 1)]
    + [s for s in product((-0.5, 0.5), repeat=8) if sum(v < 0 for v in s) % 2 == 0], dtype=float)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates add up to an even number."""
    near = np.rint(x)
    worst = np.abs(x - near).argmax(axis=1)
    rows = np.arange(len(x))
    step = np.where(x[rows, worst] >= near[rows, worst], 1, -1)
    near[rows, worst] += step * (near.sum(axis=1) % 2)
    return near


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest lattice point of each row and the neighbour next nearest to it."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    home = np.where(closer[:, None], whole, half)
    return home, home + SHORTEST[((x - home) @ SHORTEST.T).argmax(axis=1)]


def cells(vectors: np.ndarray, tables: int = TABLES, seed: int = 7) -> np.ndarray:
    """Three cells per table for each unit vector, as 64-bit keys."""
    draw = np.random.default_rng([seed, vectors.shape[1]])
    keys = []
    for table in range(tables):
        points = [nearest_e8(vectors @ draw.standard_normal((vectors.shape[1], 8)) / WIDTH)
                  for _ in range(2)]
        odd = draw.integers(1, 1 << 62, (2, 8), dtype=np.uint64) | np.uint64(1)
        code = [[((2 * p).astype(np.int64).view(np.uint64) * odd[i]).sum(axis=1) for p in points[i]]
                for i in range(2)]
        keys += [code[0][a] ^ (code[1][b] + np.uint64(table)) for a, b in ((0, 0), (1, 0), (0, 1))]
    return np.stack(keys, axis=1).view(np.int64)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=float) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def one_link_each(ids: np.ndarray, near: np.ndarray, copies: np.ndarray) -> pd.DataFrame:
    """Links that connect what ``near`` connects: each vector to the first of its group."""
    first = np.arange(len(ids))
    while True:
        least = np.where(near, first[None, :], len(ids)).min(axis=1)
        least = np.minimum(first, least)[np.minimum(first, least)]
        if (least == first).all():
            break
        first = least
    linked = first != np.arange(len(ids))
    return pd.DataFrame({"a": ids[first[linked]], "b": ids[linked]})


def links_of_each(ids: np.ndarray, near: np.ndarray, copies: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"a": ids, "b": near @ copies})


def compare(groups: DataFrame, cosine: float, result: Callable[..., pd.DataFrame]) -> DataFrame:
    """``result`` for the members of each group of ``(grp, id, copies, vector)``, as
    ``(a, b)``. A group over :data:`BLOCK` members is dealt into blocks, and every pair
    of blocks is compared in its own right."""
    sizes = groups.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                      F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (groups.join(sizes, "grp").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                     "own", (F.col("own") != F.col("other")).alias("mixed"), "id", "copies", "vector"))

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            last = held["part"].iloc[-1]
            done, held = held[held["part"] != last], held[held["part"] == last]
            yield from compared(done)
        yield from compared(held)

    def compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        units = unit_rows(rows["vector"])
        ids, copies, owner = (rows[c].to_numpy() for c in ("id", "copies", "own"))
        mixed = rows["mixed"].to_numpy()
        bounds = np.flatnonzero(np.diff(rows["part"].to_numpy(), prepend=np.nan, append=np.nan))
        found = []
        for a, b in zip(bounds, bounds[1:]):
            near = units[a:b] @ units[a:b].T >= cosine
            np.fill_diagonal(near, False)
            if mixed[a]:  # pairs inside either block are compared on their own
                near &= owner[a:b, None] != owner[None, a:b]
            if near.any():
                found.append(result(ids[a:b], near, copies[a:b]))
        if found:
            yield pd.concat(found)

    return (dealt.repartition("part").sortWithinPartitions("part")
            .mapInPandas(parts, "a long, b long"))


def link_near_duplicates(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                         vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``n_links`` (other vectors within ``cosine``), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its own).

    Null, empty and zero vectors and those with null or non-finite components link with
    nothing; vectors of different lengths are never compared. Repeated ids are vectors of
    their own for the counts. Input columns with these names are replaced.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull(), F.lit(False))
    distinct = saved(vectors.where(usable).groupBy(vector.alias("vector"))
                     .agg(F.min(id_col).alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    # Rows that repeat an id with another vector need a name of their own.
    distinct = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                keys = cells(unit_rows(rows["vector"]))
                yield pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(), keys.shape[1]), "grp": keys.ravel()})

    nodes = distinct.select(F.col("node").alias("id"), "copies", "vector")
    places = nodes.select("id", "vector").mapInPandas(locate, "id long, grp long").distinct()
    shared = places.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("grp")
    met = saved(places.join(shared, "grp"), "cells").join(nodes, "id")
    near = saved(components(compare(met, cosine, one_link_each)).withColumnsRenamed(
        {"node": "id", "component": "grp"}), "components")
    counts = (compare(near.join(nodes, "id"), cosine, links_of_each)
              .groupBy(F.col("a").alias("id")).agg(F.sum("b").alias("links")))

    named = (distinct.withColumnRenamed("id", "first").withColumnRenamed("node", "id")
             .join(near, "id", "left").join(counts, "id", "left")
             .withColumn("grp", F.coalesce("grp", "id")))
    names = named.groupBy("grp").agg(F.min("first").alias("component"))
    found = named.join(names, "grp").select("vector", F.col("component").alias("_component"), (
        F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"))
    return (vectors.withColumn("_key", F.when(usable, vector))
            .join(found.withColumnRenamed("vector", "_key"), "_key", "left")
            .withColumn("n_links", F.coalesce("_links", F.lit(0)).cast("long"))
            .withColumn("component_id", F.coalesce("_component", id_col))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
            .drop("_key", "_links", "_component"))


def embedding_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vector of ``embeddings``: its links, its component, and whether it is kept."""
    linked = link_near_duplicates(corpus_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return linked.select("vec_id", "n_links", "component_id", "kept")
