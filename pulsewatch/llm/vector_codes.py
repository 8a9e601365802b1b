"""Compress vectors to one byte per part, with codebooks learned by active-entry Lloyd rounds.

Vectors are cut into equal consecutive parts, and every part position has its own codebook. A round
assigns each part to its nearest entry and moves each entry to the mean of its parts. Most entries
soon stop moving, so every part keeps its entry and the exact distance to it: where that entry stayed
fixed, only the entries that moved can be nearer, and only these are compared. Parts whose entry
moved are compared with the whole codebook. All of it is integer arithmetic, so results don't depend
on how the rows are dealt out. The driver holds only the codebooks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text, stored
from pulsewatch.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Components of this size or more would make distances inexact.
_LIMIT = 1 << 22


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold no null or non-finite component."""
    finite = F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component x as the integer floor(scale * x)."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale))


def _matrix(column):
    """The rows of a list column as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(parts, entries):
    """Per part the position of its nearest entry, the first one of equals, and the squared distance."""
    import numpy as np

    distances = (parts**2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(parts)), best]


def reassign(parts, entries, moved, codes=None, distances=None):
    """The nearest entry of each part of one position, and its squared distance.

    `codes` and `distances` are those before the entries marked in `moved` changed; without them
    every part is compared with every entry. Of equally near entries the lowest counts.
    """
    import numpy as np

    if codes is None:
        return _nearest(parts, entries)
    codes, distances, active = codes.copy(), distances.copy(), np.nonzero(moved)[0]
    stale = moved[codes]
    if stale.any():
        codes[stale], distances[stale] = _nearest(parts[stale], entries)
    fixed = np.nonzero(~stale)[0]
    if len(fixed) and len(active):
        nearest, distance = _nearest(parts[fixed], entries[active])
        nearest = active[nearest]
        better = (distance < distances[fixed]) | ((distance == distances[fixed]) & (nearest < codes[fixed]))
        codes[fixed[better]], distances[fixed[better]] = nearest[better], distance[better]
    return codes, distances


def _assign(books, moved, first: bool):
    """Rows with new `codes` and `distances`, one for each part."""

    def assign(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if not len(batch):
                continue
            values = _matrix(batch.column("vector")).astype(np.float64)
            if np.abs(values).max() >= _LIMIT:
                raise ValueError(f"a scaled component reaches {_LIMIT}: choose a smaller scale")
            values = values.reshape(len(values), len(books), -1)
            old = [None, None] if first else [_matrix(batch.column(c)) for c in ("codes", "distances")]
            new = [
                reassign(values[:, p], books[p], moved[p], *(None if o is None else o[:, p] for o in old))
                for p in range(len(books))
            ]
            for name, column in zip(("codes", "distances"), zip(*new)):
                flat = pa.array(np.column_stack(column).ravel().astype(np.int64))
                offsets = pa.array(np.arange(len(batch) + 1) * len(books), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, flat)
                at = batch.schema.get_field_index(name)
                batch = batch.append_column(name, lists) if at < 0 else batch.set_column(at, name, lists)
            yield batch

    return assign


def _sums(count: int, entries: int):
    """Of all parts of a task: per position and entry their number and the sum of their components."""

    def sums(batches):
        import numpy as np
        import pyarrow as pa

        total, sizes = None, np.zeros(count * entries, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            values = _matrix(batch.column("vector")).reshape(len(batch) * count, -1)
            slots = (_matrix(batch.column("codes")) + np.arange(count) * entries).ravel()
            order = np.argsort(slots, kind="stable")
            used, first = np.unique(slots[order], return_index=True)
            total = np.zeros((len(sizes), values.shape[1]), np.int64) if total is None else total
            total[used] += np.add.reduceat(values[order], first, axis=0)
            sizes += np.bincount(slots, minlength=len(sizes))
        if total is not None:
            used = np.nonzero(sizes)[0]
            yield pa.RecordBatch.from_pydict(
                {"slot": used, "parts": sizes[used], "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))}
            )

    return sums


def _moved_books(encoded: DataFrame, books):
    """The codebooks with every used entry at the floor of its parts' mean."""
    count, entries, width = books.shape
    sums = encoded.select("vector", "codes").mapInArrow(_sums(count, entries), "slot long, parts long, total array<long>")
    totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)]
    new = books.copy()
    for slot, parts, *total in sums.groupBy("slot").agg(F.sum("parts"), *totals).collect():  # one row per entry
        new[slot // entries, slot % entries] = [t // parts for t in total]
    return new


def learn_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS):
    """`vectors` with the columns `codes` and `distances`, one number for each part, and the codebooks.

    `vectors` has the columns `vec_id` and `vector` (integers) and any others but those two. The
    first `entries` vectors by id, null ids last, are the first codebooks. Vectors whose length differs
    from the first one's are left out; that length must be a multiple of `parts`. Repeated rows count
    each. Of equally near entries the lowest counts; an entry without parts stays where it is.
    The codebooks are an array of position, entry and component; without vectors they have no entries.
    """
    import numpy as np

    configure_text(vectors.sparkSession)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    width = len(first[0][0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    chosen = [v for v, in first if len(v) == width]
    books = np.array(chosen, np.float64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    encoded, moved = vectors.where(F.size("vector") == width), np.ones(books.shape[:2], bool)
    for done in range(rounds + 1):
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
        schema = f"{kept}, codes array<long>, distances array<long>"
        encoded = stored(encoded.mapInArrow(_assign(books, moved, done == 0), schema), "vector-codes")
        if done < rounds and chosen:
            new = _moved_books(encoded, books)
            moved, books = (new != books).any(2), new
    return encoded, books.astype(np.int64)


def books_digest(books) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_root: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    embeddings = read_table(spark, tables_root, "embeddings", ("vec_id", "embedding", "label"))
    vectors = embeddings.where(usable(F.col("embedding"))).select(
        "vec_id", "label", scaled(F.col("embedding"), SCALE).alias("vector")
    )
    encoded, books = learn_codes(vectors)
    code = F.concat(*(F.lpad(F.lower(F.hex(F.col("codes")[p])), 2, "0") for p in range(PARTS)))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    coded = encoded.select("vec_id", "label", code.alias("code"), error.alias("error"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")
    )
