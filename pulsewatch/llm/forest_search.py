"""Nearest embeddings by inner product with forests of hash prefixes.

The rows are dealt into blocks of bounded size. A block's forest has several trees; a tree is a
sorted array of 64-bit strings, each bit telling on which side of a random plane a vector lies.
A query finds the rows with which it shares the longest prefix in each tree, and ascends all
trees together, a bit at a time, until it has met enough rows of the block. These are scored
exactly, and the best of all blocks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text, stored
from pulsewatch.sources.tables import read_table

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
TREES = 24
#: Rows to meet, counted over all trees, before a query stops ascending, as a share of the block's
#: rows. Embeddings without any clusters need as many for a recall well over 0.9.
MET_SHARE = 1.0
_BITS = 64


def _planes(dimensions: int, trees: int):
    import numpy as np

    return np.random.default_rng(20).standard_normal((dimensions, trees * _BITS)).astype(np.float32)


def _strings(vectors, planes):
    """The hash string of each vector in each tree, as (trees, vectors) unsigned numbers."""
    import numpy as np

    bits = np.packbits(vectors.astype(np.float32) @ planes > 0, axis=1)
    return np.ascontiguousarray(bits).view(">u8").astype(np.uint64).T


class PrefixForest:
    """The trees of one block of vectors.

    The largest inner product is the smallest angle once every vector has got one more
    component that makes all norms equal.
    """

    def __init__(self, vectors, trees: int = TREES):
        import numpy as np

        self.vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        rest = np.sqrt(np.maximum(0, norms.max() ** 2 - norms**2))
        self.planes = _planes(vectors.shape[1] + 1, trees)
        strings = _strings(np.column_stack([vectors, rest]), self.planes)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, 1)

    def _range(self, tree: int, strings, level):
        """From where to where in a tree the rows share `level` leading bits with each string."""
        import numpy as np

        free = np.where(level < _BITS, np.uint64(2**64 - 1) >> np.minimum(level, 63).astype(np.uint64), np.uint64(0))
        row = self.strings[tree]
        return np.searchsorted(row, strings & ~free), np.searchsorted(row, strings | free, "right")

    def candidates(self, queries, enough: int):
        """Per query the positions of the rows it meets, at least `enough` counted over all trees, or all."""
        import numpy as np

        strings = _strings(np.column_stack([queries, np.zeros(len(queries))]), self.planes)
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), _BITS + 1)
        while (high - low > 1).any():  # the longest prefix with which enough rows are met
            level = (low + high) // 2
            met = sum(np.subtract(*self._range(t, s, level)[::-1]) for t, s in enumerate(strings))
            low, high = np.where(met >= enough, level, low), np.where(met >= enough, high, level)
        ranges = [self._range(t, s, low) for t, s in enumerate(strings)]
        for q in range(len(queries)):
            if low[q] == 0:
                yield np.arange(len(self.vectors))
                continue
            met = np.zeros(len(self.vectors), bool)
            for order, (start, stop) in zip(self.order, ranges):
                met[order[start[q] : stop[q]]] = True
            yield np.nonzero(met)[0]


def nearest_in_block(ids, vectors, query_ids, queries, count: int, met_share: float = MET_SHARE):
    """(query position, row position, score) of the `count` best rows that each query meets, itself apart."""
    import numpy as np

    forest, found = PrefixForest(vectors), []
    enough = max(20 * count, int(met_share * len(ids)))
    for q, rows in enumerate(forest.candidates(queries, enough)):
        rows = rows[ids[rows] != query_ids[q]]
        scores = vectors[rows] @ queries[q]
        if len(rows) > count:
            edge = np.partition(scores, len(rows) - count)[len(rows) - count]
            rows, scores = rows[scores >= edge], scores[scores >= edge]
        best = np.lexsort([ids[rows], -scores])[:count]
        found.append((np.full(len(best), q), rows[best], scores[best]))
    return [np.concatenate(x) for x in zip(*found)]


def _search(count: int, met_share: float):
    def search(rows, queries):
        import numpy as np
        import pandas as pd

        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        vectors, asked = (np.stack(f["vector"].to_list()).astype(np.float64) for f in (rows, queries))
        q, row, score = nearest_in_block(ids, vectors, query_ids, asked, count, met_share)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[row], "score": score})

    return search


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) without vectors that are null, zero or hold null or non-finite components.

    Of rows with one id the smallest vector counts; rows without an id take no part.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("vector"))
    )


def search(vectors: DataFrame, queries: DataFrame, count: int, met_share: float = MET_SHARE) -> DataFrame:
    """For each query its `count` nearest `vectors` by inner product, the row of its own id apart.

    Both are stored tables of (vec_id, vector) with unique ids; vectors of different lengths don't
    meet. Every block of rows is searched for every block of queries, and gives `count` rows a query.
    """
    configure_text(vectors.sparkSession)
    blocks = [-(-max(1, t.count()) // n) for t, n in ((vectors, ROWS_PER_BLOCK), (queries, QUERIES_PER_BLOCK))]

    def dealt(table, own, other, own_blocks, other_blocks):
        return table.select(
            "vec_id",
            "vector",
            F.size("vector").alias("dimensions"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        ).groupBy("dimensions", "row_block", "query_block")

    rows = dealt(vectors, "row_block", "query_block", *blocks)
    asked = dealt(queries, "query_block", "row_block", *reversed(blocks))
    found = rows.cogroup(asked).applyInPandas(_search(count, met_share), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def nearest_embeddings(spark: SparkSession, tables_root: str, every: int = 20, count: int = 20) -> DataFrame:
    """The 20 nearest embeddings of each whose id is divisible by 20, nearest first."""
    vectors = stored(usable_vectors(read_table(spark, tables_root, "embeddings", ("vec_id", "embedding"))), "vectors")
    found = search(vectors, vectors.where(F.col("vec_id") % every == 0), count)
    return found.select("query_id", "rank", "vec_id", "score")
