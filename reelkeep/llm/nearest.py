"""Exact top-k search by inner product: a kNN join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot.  For a query q and a
vector x at distance r from its cell's pivot p,

    q.p - |q| r  <=  q.x  <=  q.p + |q| r

so the smallest distances of each cell give a score that the query's k-th best
answer reaches, and that score gives the distance from which on a cell's
vectors can still matter.  Queries are grouped by pivot; a vector is copied only
to the groups it can matter to, and each group is solved locally in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.llm.common import stored


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", scale: int = 256, pivots: int = 64,
                       group_queries: int = 4096, block_rows: int = 65536) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    Components count as ``floor(scale * x)``; sums stay exact up to 2**53.
    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``, ties
    going to the smaller id; fewer than ``k`` rows where there are fewer others.

    Vectors that are null, or hold null or non-finite components, and rows with a
    null id take no part.  Rows that repeat an id count once (the smallest
    vector).  Vectors of unequal length are padded with zeros.  Other columns are
    ignored."""
    spark = vectors.sparkSession
    component = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector_column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = stored(vectors.where(F.col(id_column).isNotNull() & usable)
                  .select(F.col(id_column).alias("id"), component.alias("v"), is_query.alias("asks"))
                  .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")), "vectors")
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    result = f"query_id {rows.schema['id'].dataType.simpleString()}, rank int, " \
             f"{id_column} {rows.schema['id'].dataType.simpleString()}, score long"
    if not n or not asking:
        return spark.createDataFrame([], result)
    # A fixed number of pivots, spread over the ids by hash.
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("v").toPandas()["v"]
    centre = _matrix(chosen, width)
    squares = (centre ** 2).sum(1)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = _matrix(b["v"], width)
            apart = np.maximum((x ** 2).sum(1)[:, None] + squares - 2 * x @ centre.T, 0)
            b["cell"] = apart.argmin(1)
            b["far"] = np.sqrt(apart.min(1))
            yield b

    vector = rows.schema["v"].dataType.simpleString()
    id_type = rows.schema["id"].dataType.simpleString()
    placed = stored(rows.mapInPandas(cells, f"id {id_type}, v {vector}, asks boolean, cell int, far double"), "cells")
    # Per cell the k + 1 smallest distances (one may be the query itself): a bounded summary.
    close = F.row_number().over(Window.partitionBy("cell").orderBy("far", "id"))
    summary = placed.select("cell", "far", "id").withColumn("nth", close).where(F.col("nth") <= k + 1).toPandas()
    near_cell, near_far = summary["cell"].to_numpy(), summary["far"].to_numpy()
    groups = ceil(asking / group_queries)

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per query group and cell: the distance from which on a vector can matter."""
        for b in batches:
            q = _matrix(b["v"], width)
            length = np.maximum(np.sqrt((q ** 2).sum(1)), 1e-9)[:, None]
            product = q @ centre.T
            sure = np.sort(product[:, near_cell] - length * near_far, axis=1)
            floor = sure[:, -(k + 1)] if sure.shape[1] > k else np.full(len(q), -np.inf)
            least = (floor[:, None] - product) / length - 1e-6 * (1 + np.abs(product) / length)
            found = pd.DataFrame(least).groupby(b["grp"].to_numpy()).min()
            yield pd.DataFrame({"grp": np.repeat(found.index.to_numpy(), found.shape[1]),
                                "cell": np.tile(np.arange(found.shape[1]), len(found)),
                                "least": found.to_numpy().ravel()})

    # Queries of one cell share a group, unless the cell holds more than a group's share.
    spot = F.pmod(F.col("cell") * groups / F.lit(len(centre)) + F.pmod(F.xxhash64("id"), F.lit(groups))
                  * (F.count("*").over(Window.partitionBy("cell")) > group_queries).cast("int"), F.lit(groups))
    queries = placed.where("asks").withColumn("grp", F.floor(spot).cast("int"))
    needed = (queries.select("grp", "v").mapInPandas(reach, "grp int, cell int, least double")
              .groupBy("grp", "cell").agg(F.min("least").alias("least")))
    # Blocks: as many as there are shuffle partitions, of 512 to block_rows vectors.
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(ceil(n / block_rows), min(wanted, ceil(n / 512)))
    copies = (placed.join(needed, "cell").where("far >= least")
              .select("grp", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "v"))
    asked = queries.select("grp", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           F.col("id").alias("query"), F.col("v").alias("w"))

    def solve(key, q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(x):
            x = x.sort_values("id", ignore_index=True)
            ids, data = x["id"].to_numpy(), _matrix(x["v"], width)
            for at in range(0, len(q), 256):
                part = q.iloc[at:at + 256]
                score = _matrix(part["w"], width) @ data.T
                for query, line in zip(part["query"], score):
                    line[ids == query] = -np.inf
                    bound = np.partition(line, -min(k, len(line)))[-min(k, len(line))]
                    best = np.flatnonzero((line >= bound) & (line > -np.inf))
                    best = best[np.argsort(-line[best], kind="stable")][:k]
                    found.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": line[best].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    local = asked.groupBy("grp", "block").cogroup(copies.groupBy("grp", "block")).applyInPandas(
        solve, f"query_id {id_type}, id {id_type}, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (local.withColumn("rank", best).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
