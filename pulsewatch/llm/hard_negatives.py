"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are exact inner products of integer vectors. Several rows' components, biased to be
non-negative, lie in separate fields of one wide number, so that one multiplication by an anchor's
component serves all of them; summed over the components, each field holds one row's score, from which
the biases are taken out again. Double-precision products are exact up to 2**53, which sets the
number of fields; where not even one field fits, whole numbers of any width take their place.

Anchors are scored against all rows in blocks of bounded size: once for their positives, then for
the negatives whose scores lie within each positive's limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text, stored
from pulsewatch.llm.vector_codes import scaled, usable

ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 32_768, 4_096
#: Anchors multiplied at once, to bound the size of the products.
_AT_ONCE = 256
_EXACT_BITS = 53


class PackedRows:
    """Integer vectors packed for exact inner products with integer anchors of a known range."""

    def __init__(self, rows, anchors):
        import numpy as np

        self.count, self.dimensions = rows.shape
        self.bias, self.anchor_bias = -int(rows.min()), -int(anchors.min())
        largest = (int(rows.max()) + self.bias) * (int(anchors.max()) + self.anchor_bias) * self.dimensions
        self.width = max(1, largest.bit_length())
        self.fields = max(1, _EXACT_BITS // self.width)
        self.kind = np.float64 if self.width <= _EXACT_BITS else object
        biased = np.zeros((-(-self.count // self.fields) * self.fields, self.dimensions), self.kind)
        biased[: self.count] = rows.astype(self.kind) + self.bias
        weights = np.array([1 << self.width * f for f in range(self.fields)], self.kind)
        self.packed = (biased.reshape(-1, self.fields, self.dimensions) * weights[:, None]).sum(1)
        self.sums = rows.astype(self.kind).sum(1)

    def scores(self, anchors):
        """The inner product of each anchor (first axis) with each row, as whole numbers."""
        import numpy as np

        whole = np.int64 if self.kind is np.float64 else object
        anchors = anchors.astype(self.kind)
        products = ((anchors + self.anchor_bias) @ self.packed.T).astype(whole)
        shifts = np.array([self.width * f for f in range(self.fields)], whole)
        fields = products[:, :, None] >> shifts & ((1 << self.width) - 1)
        fields = fields.reshape(len(anchors), -1)[:, : self.count]
        of_anchor = self.bias * (anchors.sum(1) + self.dimensions * self.anchor_bias)
        return fields - of_anchor.astype(whole)[:, None] - (self.anchor_bias * self.sums).astype(whole)


def _first(rows, scores, count: int):
    """The `count` highest of `rows`, equal scores in row order; `scores` holds every row's."""
    import numpy as np

    own = scores[rows]
    if len(rows) > count:
        edge = np.partition(own, len(rows) - count)[len(rows) - count]
        rows = rows[own >= edge]
        own = scores[rows]
    return rows[np.argsort(-own, kind="stable")[:count]]


def _compared(choose):
    """Let each anchor of a block choose among a block of rows; gives (anchor_id, positive, row, score)."""

    def compare(rows, anchors):
        import numpy as np
        import pandas as pd

        found = []
        if len(rows) and len(anchors):
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            vectors, asked = (np.stack(f["vector"].to_list()) for f in (rows, anchors))
            packed = PackedRows(vectors, asked)
            for start in range(0, len(anchors), _AT_ONCE):
                some = anchors.iloc[start : start + _AT_ONCE]
                for anchor, scores in zip(some.itertuples(), packed.scores(asked[start : start + _AT_ONCE])):
                    for positive, chosen in choose(anchor, ids, labels == anchor.label, scores):
                        found += [(anchor.vec_id, positive, i, s) for i, s in zip(ids[chosen], scores[chosen])]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "vec_id", "score"])

    return compare


def _positives(count: int):
    import numpy as np

    def choose(anchor, ids, alike, scores):
        yield None, _first(np.nonzero(alike & (ids != anchor.vec_id))[0], scores, count)

    return choose


def _negatives(count: int, lowest: int, highest: int):
    """`lowest` and `highest` are the limits of a negative's score, in hundredths of the positive's."""
    import numpy as np

    def choose(anchor, ids, alike, scores):
        for positive, score in zip(anchor.positive_ids, anchor.positive_scores):
            low, high = -(-lowest * int(score) // 100), highest * int(score) // 100
            yield positive, _first(np.nonzero(~alike & (scores >= low) & (scores <= high))[0], scores, count)

    return choose


def _scored(rows: DataFrame, anchors: DataFrame, choose, blocks: tuple[int, int]) -> DataFrame:
    """What anchors choose from every block of rows; vectors of different lengths don't meet."""

    def dealt(table, own, other, own_blocks, other_blocks):
        return table.select(
            *(F.col(c).alias(c) for c in table.columns),  # both tables may come from one: tell their columns apart
            F.size("vector").alias("dimensions"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        ).groupBy("dimensions", "row_block", "anchor_block")

    return (
        dealt(rows, "row_block", "anchor_block", *blocks)
        .cogroup(dealt(anchors, "anchor_block", "row_block", *reversed(blocks)))
        .applyInPandas(_compared(choose), "anchor_id long, positive_id long, vec_id long, score long")
    )


def _ranked(found: DataFrame, count: int, *group: str) -> DataFrame:
    """The `count` highest of each group with their rank, equal scores by id."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
) -> DataFrame:
    """For each anchor and each of its best `positives`, the best `negatives` within the score limits.

    Both tables are stored and have `vec_id` (unique), `label` and `vector` (integers), none of them null.
    A negative has another label and scores `lowest` to `highest` per cent of the positive; with a
    negative positive score there is no such range. Anchors without positives or negatives give no rows.
    Equal scores are ordered by id.
    """
    configure_text(rows.sparkSession)
    blocks = tuple(-(-max(1, t.count()) // n) for t, n in ((rows, ROWS_PER_BLOCK), (anchors, ANCHORS_PER_BLOCK)))
    best = _ranked(_scored(rows, anchors, _positives(positives), blocks), positives, "anchor_id")
    of_anchor = best.groupBy("anchor_id").agg(
        F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")
    )
    of_anchor = stored(anchors.join(of_anchor, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    found = _ranked(
        _scored(rows, of_anchor, _negatives(negatives, lowest, highest), blocks), negatives, "anchor_id", "positive_id"
    )
    pairs = of_anchor.select(
        F.col("vec_id").alias("_anchor"), F.inline(F.arrays_zip("positive_ids", "positive_scores"))
    ).toDF("_anchor", "_positive", "positive_score")
    return found.join(pairs, (F.col("anchor_id") == F.col("_anchor")) & (F.col("positive_id") == F.col("_positive"))).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def labelled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that have all three; of rows with one id the smallest counts."""
    kept = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    row = F.struct("label", scaled(F.col("embedding"), scale).alias("vector"))
    return kept.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")
