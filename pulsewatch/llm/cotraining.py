"""Classify documents by quality with two views that teach each other.

One classifier sees what a text is made of, the other what is known about its page: source,
language, length, line structure. Both start from the labelled documents. In every
round each gives the other the unlabelled documents it is surest of. At the end
both are calibrated on labelled documents held back for it, and their evidence is added up.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text
from pulsewatch.sources.tables import read_table

#: Labelled documents to fit on and unlabelled ones to exchange, at most.
LABELLED_ROWS = 6_000
UNLABELLED_ROWS = 6_000
ROUNDS = 5
#: How sure a classifier must be of a label it gives away, and the share of the pool given in a round.
CONFIDENT = 0.95
GIVEN_SHARE = 0.1
#: A document goes if it is at least this likely to be bad.
REJECT_AT = 0.5

_PAIRS = 256
_NAMES = 32


def text_view(text: str):
    """Shares of the text's byte pairs (in 256 hashed kinds), of kinds of characters, of repeats."""
    import numpy as np

    content = np.frombuffer(text.encode(), np.uint8)
    view = np.zeros(_PAIRS + 6, np.float32)
    if len(content) > 1:
        pair = np.frombuffer(content.tobytes()[: len(content) // 2 * 2], np.uint16)
        view[:_PAIRS] = np.bincount((pair.astype(np.uint32) * 40503 >> 7) % _PAIRS, minlength=_PAIRS) / len(pair)
    kinds = np.bincount(content, minlength=256) / max(1, len(content))
    words = text.split()
    view[_PAIRS:] = (
        kinds[65:91].sum(),
        kinds[48:58].sum(),
        kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum(),
        sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words)),
        len(set(words)) / max(1, len(words)) ** 0.9,
        len(words) / max(1, len(content)),
    )
    return np.sqrt(view)


def page_view(text: str, lang: str | None, source: str | None, n_chars: int | None):
    """Hashed language and source, the stated length, and how the text is laid out in lines."""
    import zlib

    import numpy as np

    view = np.zeros(_NAMES + 5, np.float32)
    for kind, name in (("lang", lang), ("source", source)):
        view[zlib.crc32(f"{kind}={name}".encode()) % _NAMES] = 1
    lines = text.split("\n")
    length = max(1, len(text))
    view[_NAMES:] = (
        np.log1p(max(0, n_chars or 0)) / 10,
        np.log1p(len(lines)) / 5,
        np.log1p(length / len(lines)) / 5,
        (len(lines) - len(set(lines))) / len(lines),
        max(map(len, lines)) / length,
    )
    return view


class Logistic:
    """Logistic regression on standardised features, fitted by Newton steps."""

    def __init__(self, x, y, penalty: float = 3.0, balanced: bool = True):
        """`balanced`: both classes weigh the same, however rare one is."""
        import numpy as np

        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        x, self.weights = self._scaled(x), np.zeros(x.shape[1] + 1)
        balance = np.where(y, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3)) if balanced else 1.0
        ridge = np.full(x.shape[1], penalty)
        ridge[-1] = 1e-3
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (balance * (p - y)) + ridge * self.weights
            curve = (x * (balance * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            self.weights = self.weights - np.linalg.solve(curve, slope)

    def _scaled(self, x):
        import numpy as np

        return np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])

    def logit(self, x):
        return self._scaled(x) @ self.weights


def _held_back(count: int):
    """True for the quarter of the labelled rows that only calibrates."""
    import numpy as np

    return np.random.default_rng(9).random(count) < 0.25


class CoTrained:
    """Two fitted views and the weights that turn their logits into one calibrated probability."""

    def __init__(self, views, labels, unlabelled, rounds: int = ROUNDS):
        """`views` and `unlabelled`: a pair of feature arrays each; `labels`: true where a row is bad."""
        import numpy as np

        held = _held_back(len(labels))
        x = [v[~held] for v in views]
        y = [labels[~held]] * 2
        free = np.ones(len(unlabelled[0]), bool)
        self.models = [Logistic(*view) for view in zip(x, y)]
        prior = labels.mean()
        for _ in range(rounds):
            given = []
            for own, model in enumerate(self.models):
                sure = model.logit(unlabelled[own])
                sure[~free] = 0
                for bad, share in ((True, prior), (False, 1 - prior)):
                    strength = sure if bad else -sure
                    count = int(GIVEN_SHARE * share * len(sure))
                    best = np.argsort(-strength, kind="stable")[:count]
                    given.append((1 - own, best[strength[best] > np.log(CONFIDENT / (1 - CONFIDENT))], bad))
            for to, rows, bad in given:
                x[to] = np.concatenate([x[to], unlabelled[to][rows]])
                y[to] = np.append(y[to], np.full(len(rows), bad))
                free[rows] = False
            if not any(len(rows) for _, rows, _ in given):
                break
            self.models = [Logistic(*view) for view in zip(x, y)]
        self.combined = Logistic(self._logits([v[held] for v in views]), labels[held], penalty=0.1, balanced=False)

    def _logits(self, views):
        import numpy as np

        return np.clip(np.column_stack([m.logit(v) for m, v in zip(self.models, views)]), -12, 12)

    def probability(self, views):
        """How likely each row is to be bad."""
        import numpy as np

        return 1 / (1 + np.exp(-self.combined.logit(self._logits(views))))


def _views(columns):
    import numpy as np

    rows = [(t or "", *rest) for t, *rest in zip(*columns)]
    text = np.array([text_view(r[0]) for r in rows]).reshape(-1, _PAIRS + 6)
    return text, np.array([page_view(*r) for r in rows]).reshape(-1, _NAMES + 5)


_READ = ("text", "lang", "source", "n_chars")


def _sample(documents: DataFrame, labels: DataFrame, labelled_rows: int, unlabelled_rows: int):
    """The features of a sample by hash of the id, with `bad` (null where there is no label)."""
    known = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
    )
    by_hash = F.xxhash64("doc_id", F.lit(11))
    ids = documents.select("doc_id").distinct()
    chosen = (
        known.join(ids, "doc_id", "left_semi").orderBy(by_hash).limit(labelled_rows)
        .unionByName(
            ids.join(known, "doc_id", "left_anti").withColumn("bad", F.lit(None).cast("boolean"))
            .orderBy(by_hash).limit(unlabelled_rows)
        )
    )

    def features(frames):
        for frame in frames:
            text, page = _views(frame[c] for c in _READ)
            yield frame[["doc_id", "bad"]].assign(text=list(text), page=list(page))

    return (
        documents.select("doc_id", *_READ)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "bad", "text", "lang", "source", F.col("n_chars").cast("double").alias("n_chars"))
        .na.fill({"n_chars": 0.0})
        .mapInPandas(features, "doc_id long, bad boolean, text array<float>, page array<float>")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    labelled_rows: int = LABELLED_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
) -> CoTrained | None:
    """The classifier, or None without labelled documents of both kinds."""
    import numpy as np

    sample = _sample(documents, labels, labelled_rows, unlabelled_rows)

    def stack(rows):
        widths = {"text": _PAIRS + 6, "page": _NAMES + 5}
        return [np.stack(rows[c].to_list()) if len(rows) else np.zeros((0, n)) for c, n in widths.items()]

    known = sample[sample["bad"].notna()]
    bad = known["bad"].to_numpy(bool)
    held = _held_back(len(bad))
    if not all((bad[part] == kind).any() for part in (held, ~held) for kind in (True, False)):
        return None
    return CoTrained(stack(known), bad, stack(sample[sample["bad"].isna()]))


def bad_probability(documents: DataFrame, labels: DataFrame) -> Column:
    """A column of `documents`: how likely each is to be bad.

    A null text is classified as an empty one. Without labelled documents of both kinds nothing
    can be learned, and the probability is 0.
    """
    spark = configure_text(documents.sparkSession)
    fitted = fit(documents, labels)
    if fitted is None:
        return F.lit(0.0)
    model = spark.sparkContext.broadcast(fitted)

    @F.pandas_udf("double")
    def probability(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series(model.value.probability(_views((text, lang, source, n_chars))))

    return probability("text", "lang", "source", F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)))


def document_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document's probability of being bad, and whether it is kept."""
    documents = read_table(spark, tables_root, "documents", ("doc_id", *_READ))
    bad = bad_probability(documents, read_table(spark, tables_root, "labels", ("doc_id", "quality")))
    return documents.select("doc_id", bad.alias("bad_probability")).withColumn("keep", F.col("bad_probability") < REJECT_AT)
