"""Classify documents with a chain of linear models.

The categories are predicted one after the other.  Each model sees the words of
the text and the probabilities of the categories before it.  In training, those
are out-of-fold predictions, so that a model learns how far to trust them.

Features are the presence of words and of word beginnings (lower-cased, without
punctuation).  The models are fitted on at most ``SAMPLE`` labelled documents,
chosen by a hash of their ids, and are then applied to every document.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import PUNCTUATION, row_of, text_blocks
from strata.session import checkpoint_dir

SAMPLE = 20_000
FOLDS = 3
MIN_DOCS = 8
FEATURES = 3_000
BEGINNING = 6
SLICE = 1 << 19


@dataclass
class Link:
    """One model of the chain: sorted feature hashes, their weights, the weights of
    the earlier categories' log odds, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float


def min_docs(labelled: int) -> int:
    """How many of the labelled documents must hold a feature: few labels need rare words, too."""
    return min(MIN_DOCS, max(2, labelled // 100))


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row of each feature, feature hash); features may repeat."""
    for block in text_blocks(column, fold_case=True):
        starts, stops, offsets = block.words(PUNCTUATION)
        row = row_of(offsets)
        words = block.hash_spans(starts, stops)
        heads = block.hash_spans(starts, np.minimum(stops, starts + BEGINNING), seed=1)
        yield block.first, len(offsets) - 1, np.concatenate((row, row)), np.concatenate((words, heads))


def _known(row: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, place in the vocabulary) of features that the vocabulary holds."""
    if not len(vocabulary):
        return row[:0], row[:0]
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = vocabulary[place] == hashes
    both = np.unique(row[found] * len(vocabulary) + place[found])
    return both // len(vocabulary), both % len(vocabulary)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, row, hashes in _features(batch.column(0)):
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64))], ["feature"])


def _example_rows(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, row, hashes in _features(batch.column(0)):
                row, place = _known(row, hashes, vocabulary.value)
                cuts = np.searchsorted(row, np.arange(rows + 1))
                held = [place[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, rows), pa.array(held, pa.binary())],
                                                 ["labels", "places"])
    return run


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _sums(keys: np.ndarray, size: int, values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The sum of ``values[by]`` for each key below ``size``, a slice at a time to bound memory."""
    out = np.zeros(size)
    for first in range(0, len(keys), SLICE):
        part = slice(first, first + SLICE)
        out += np.bincount(keys[part], weights=values[by[part]], minlength=size)
    return out


def fit_link(rows: np.ndarray, places: np.ndarray, vocabulary: np.ndarray, earlier: np.ndarray,
             labels: np.ndarray, penalty: float = 2.0, steps: int = 150) -> Link:
    """Logistic regression on the features that set the category apart most."""
    n, rate = len(labels), float(np.clip(labels.mean(), 1e-4, 1 - 1e-4)) if len(labels) else 0.0
    seen = _sums(places, len(vocabulary), np.ones(n), rows)
    hits = _sums(places, len(vocabulary), labels, rows)
    score = np.abs(hits - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    score[seen < min_docs(n)] = 0
    chosen = np.sort(np.argsort(-score, kind="stable")[:FEATURES])
    chosen = chosen[score[chosen] > 2]
    if rate in (0.0, 1e-4) or not n:
        return Link(vocabulary[:0], np.zeros(0), np.zeros(earlier.shape[1]), -10.0)
    number = np.full(len(vocabulary), -1, dtype=np.int32)
    number[chosen] = np.arange(len(chosen))
    inside = number[places] >= 0
    rows, places = rows[inside], number[places[inside]]
    # Gradient steps with momentum, scaled by a bound of each weight's curvature.
    per_row = np.bincount(rows, minlength=n) + earlier.shape[1] + 1.0
    curve = 0.25 * _sums(places, len(chosen), per_row, rows) + penalty
    curve_earlier = 0.25 * (earlier**2 * per_row[:, None]).sum(0) + penalty
    weights, chain, start = np.zeros(len(chosen)), np.zeros(earlier.shape[1]), float(_log_odds(np.array(rate)))
    last = (weights, chain, start)
    for step in range(steps):
        pull = step / (step + 3)
        ahead = tuple(now + pull * (now - was) for now, was in zip((weights, chain, start), last, strict=True))
        odds = _sums(rows, n, ahead[0], places) + earlier @ ahead[1] + ahead[2]
        miss = labels - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        last = (weights, chain, start)
        weights = ahead[0] + (_sums(places, len(chosen), miss, rows) - penalty * ahead[0]) / curve
        chain = ahead[1] + (miss @ earlier - penalty * ahead[1]) / curve_earlier
        start = ahead[2] + miss.sum() / (0.25 * per_row.sum())
    return Link(vocabulary[chosen], weights, chain, float(start))


def predict(link: Link, n: int, rows: np.ndarray, hashes: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Probabilities for ``n`` texts from their features."""
    rows, places = _known(rows, hashes, link.features)
    odds = np.bincount(rows, weights=link.weights[places], minlength=n) + earlier @ link.earlier + link.intercept
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _fit_examples(examples: pa.Table, vocabulary: np.ndarray, categories: int) -> tuple[list[Link], float]:
    """Fit the chain and its threshold on (labels, places) rows."""
    examples = examples.sort_by([("labels", "ascending"), ("places", "ascending")]).combine_chunks()
    held = [np.frombuffer(p.as_buffer(), np.int32) for p in examples["places"]]
    rows = np.repeat(np.arange(len(held), dtype=np.int32), [len(h) for h in held])
    places = np.concatenate(held) if held else np.zeros(0, np.int32)
    labels = np.array([[int(c) for c in row] for row in examples["labels"].to_pylist()],
                      dtype=float).reshape(len(held), categories)
    # Equal texts are neighbours now and must not be split between folds.
    group = np.cumsum([i > 0 and not np.array_equal(held[i], held[i - 1]) for i in range(len(held))])
    fold = (group * 7919 % 104729) % FOLDS if len(held) else np.zeros(0, int)
    size = len(held)
    del held, examples  # The arrays above hold all that the fits need.
    chain, earlier, out = [], np.zeros((size, 0)), np.zeros(size)
    for category in range(categories):
        truth, out = labels[:, category], np.zeros(size)
        for part in range(FOLDS):
            number = (np.cumsum(fold != part) - 1).astype(np.int32)
            inside = fold[rows] != part
            link = fit_link(number[rows[inside]], places[inside], vocabulary, earlier[fold != part],
                            truth[fold != part])
            outside = ~inside
            out[fold == part] = predict(link, size, rows[outside].astype(np.int64),
                                        vocabulary[places[outside]], earlier)[fold == part]
        chain.append(fit_link(rows, places, vocabulary, earlier, truth))
        earlier = np.column_stack((earlier, _log_odds(out)))
    best, threshold = -1.0, 0.5
    for cut in np.arange(0.5, 0.95, 0.05) if size else []:
        taken = out >= cut
        f1 = 2 * (labels[taken, -1]).sum() / max(1, taken.sum() + labels[:, -1].sum())
        if f1 > best:
            best, threshold = f1, float(cut)
    return chain, threshold


def _model_rows(vocabulary, categories: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            model = pickle.dumps(_fit_examples(pa.Table.from_batches(held), vocabulary.value, categories))
            yield pa.RecordBatch.from_arrays([pa.array([model])], ["model"])
    return run


def fit_chain(labelled: DataFrame, categories: list[str], text_column: str = "text",
              id_column: str = "doc_id") -> tuple[list[Link], float]:
    """Fit the chain, and the threshold of the last category that its out-of-fold
    predictions do best with (by F1).  Rows with a null category are left out.

    One task fits all models, on the features of ``SAMPLE`` documents at most; only
    the fitted weights come back."""
    spark = labelled.sparkSession
    checkpoint_dir(spark)
    flags = F.concat(*[F.col(c).cast("int").cast("string") for c in categories])
    sample = (labelled.filter(flags.isNotNull()).select(F.col(text_column).alias("text"), flags.alias("labels"),
                                                        F.xxhash64(id_column).alias("draw"))
              .orderBy("draw", "text").limit(SAMPLE).select("text", "labels").checkpoint())
    least = min_docs(sample.count())
    # Bounded by the sample: a feature stands in several of its documents.
    features = (sample.repartition(16).mapInArrow(_feature_rows, "feature long").groupBy("feature").count()
                .filter(F.col("count") >= least).select("feature").toArrow()["feature"].to_numpy())
    vocabulary = spark.sparkContext.broadcast(np.sort(features.view(np.uint64)))
    model = (sample.repartition(16).mapInArrow(_example_rows(vocabulary), "labels string, places binary")
             .repartition(1).mapInArrow(_model_rows(vocabulary, len(categories)), "model binary").first())
    if model is None:
        none = pa.table({"labels": pa.array([], pa.string()), "places": pa.array([], pa.binary())})
        return _fit_examples(none, vocabulary.value, len(categories))
    return pickle.loads(model["model"])


def classify(docs: DataFrame, chain: list[Link], threshold: float, categories: list[str],
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, a probability per category, and ``rejected``: whether the
    last category reaches the threshold.  Null and empty texts are never rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, row, hashes in _features(batch.column(1)):
                earlier, found = np.zeros((n, 0)), []
                for link in shared.value:
                    found.append(predict(link, n, row, hashes, earlier))
                    earlier = np.column_stack((earlier, _log_odds(found[-1])))
                rejected = (found[-1] >= threshold) & (np.bincount(row, minlength=n) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), *map(pa.array, found), pa.array(rejected)],
                    ["row_id", *categories, "rejected"])

    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"))
    kind = rows.schema["row_id"].dataType.simpleString()
    columns = ", ".join(f"`{c}` double" for c in categories)
    return rows.mapInArrow(run, f"row_id {kind}, {columns}, rejected boolean").withColumnRenamed(
        "row_id", id_column)


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Junk and toxicity probabilities of all documents, learned from ``labels``
    (doc_id, quality, toxic).  Junk comes first in the chain: its vocabulary tells
    odd text from abuse.  Of repeated labels of a document the worst count."""
    known = labels.groupBy("doc_id").agg((F.lit(1) - F.min("quality")).alias("junk"), F.max("toxic").alias("toxic"))
    # The sample is chosen by ids, so that only its texts are moved.  It has at most SAMPLE rows.
    drawn = (docs.select("doc_id").distinct().join(known.dropna(), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    chain, threshold = fit_chain(labelled, ["junk", "toxic"])
    return classify(docs, chain, threshold, ["junk", "toxic"])


def documents_by_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxic_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
