"""Group near-duplicate embeddings by comparing PCA-ordered tiles.

Vectors of one label are scaled to length 1, turned so that their leading
dimensions hold most of the variance, ordered by the first of these and cut
into tiles of bounded size.  Tiles whose ranges lie too far apart hold no
similar pair.  Other tiles are compared a few dimensions at a time: what the
remaining dimensions can still add is at most the product of the remaining
lengths, so most pairs drop out early.  The survivors' cosine is computed from
the vectors as given, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import checkpoint_dir

COSINE = 0.98
TILE_ROWS = 1024
STEPS = (8, 16, 32)
MARGIN = 1e-9


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of up to ``size`` dimensions as rows, padded with zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = np.asarray(column.flatten(), dtype=float)
    return out


def _unit(matrix: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square overflows.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _moment_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column(0), size))
                total[:size] += unit.T @ unit
                total[size] += unit.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["cell", "value"])
    return run


def _turned_rows(basis):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead = _unit(_matrix(batch.column(3), len(basis.value))) @ basis.value[:, 0] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lead, pa.float64())],
                                             [*batch.schema.names, "lead"])
    return run


def _tile_rows(size: int):
    """Pack sorted rows (label, first, copies, vector, lead) into tiles of one label."""
    def tile(label: str, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        lead = rows["lead"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array([label]), pa.array([lead.min()]), pa.array([lead.max()]),
             pa.array([rows["first"].to_numpy().tobytes()]), pa.array([rows["copies"].to_numpy().tobytes()]),
             pa.array([_matrix(rows["vector"].combine_chunks(), size).tobytes()])],
            ["label", "low", "high", "ids", "copies", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label, parts, held = None, [], 0
        for batch in batches:
            labels = np.asarray(batch.column(0).to_pylist(), dtype=object)
            cuts = np.concatenate(([0], np.flatnonzero(labels[1:] != labels[:-1]) + 1, [len(labels)]))
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                while low < high:
                    if parts and (labels[low] != label or held == TILE_ROWS):
                        yield tile(label, parts)
                        parts, held = [], 0
                    label, take = labels[low], min(high - low, TILE_ROWS - held)
                    parts.append(batch.slice(low, take))
                    low, held = low + take, held + take
        if parts:
            yield tile(label, parts)
    return run


def similar_pairs(a: np.ndarray, b: np.ndarray, basis: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``a`` and ``b`` whose cosine reaches the threshold."""
    unit_a, unit_b = _unit(a), _unit(b)
    turned_a, turned_b = unit_a @ basis, unit_b @ basis
    rest_a = np.sqrt(np.maximum(0, np.cumsum(turned_a[:, ::-1]**2, axis=1)[:, ::-1]))
    rest_b = np.sqrt(np.maximum(0, np.cumsum(turned_b[:, ::-1]**2, axis=1)[:, ::-1]))
    size = len(basis)
    steps = [s for s in STEPS if s < size]
    done = steps[0] if steps else size
    sums = turned_a[:, :done] @ turned_b[:, :done].T
    if done < size:
        left, right = np.nonzero(sums + np.outer(rest_a[:, done], rest_b[:, done]) >= cosine - MARGIN)
        sums = sums[left, right]
        for end in [*steps[1:], size]:
            sums += np.einsum("ij,ij->i", turned_a[left, done:end], turned_b[right, done:end])
            done = end
            most = sums + (rest_a[left, done] * rest_b[right, done] if done < size else 0)
            stay = most >= cosine - MARGIN
            left, right, sums = left[stay], right[stay], sums[stay]
    else:
        left, right = np.nonzero(sums >= cosine - MARGIN)
    exact = np.einsum("ij,ij->i", a[left], b[right]) / (np.linalg.norm(a[left], axis=1)
                                                       * np.linalg.norm(b[right], axis=1))
    exact = np.where(np.isfinite(exact), exact, np.einsum("ij,ij->i", unit_a[left], unit_b[right]))
    return left[exact >= cosine], right[exact >= cosine]


def _link_rows(basis, cosine: float):
    """For two tiles: how many vectors each row links with, and a root it is tied to.

    Links inside the two tiles are reduced to one root per connected row, so a
    dense group costs rows, not pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, copies, vectors = [], [], []
                for side in range(2):
                    ids.append(np.frombuffer(batch.column(1 + 3 * side)[row].as_buffer(), np.int64))
                    copies.append(np.frombuffer(batch.column(2 + 3 * side)[row].as_buffer(), np.int64))
                    vectors.append(np.frombuffer(batch.column(3 + 3 * side)[row].as_buffer(), float)
                                   .reshape(len(ids[-1]), -1))
                left, right = similar_pairs(*vectors, basis.value, cosine)
                if batch.column(0)[row].as_py():
                    left, right = left[left < right], right[left < right]
                    right_at, nodes, weight = right, ids[0], copies[0]
                else:
                    right_at = right + len(ids[0])
                    nodes, weight = np.concatenate(ids), np.concatenate(copies)
                links = (np.bincount(left, weights=weight[right_at], minlength=len(nodes))
                         + np.bincount(right_at, weights=weight[left], minlength=len(nodes))).astype(np.int64)
                root, before = nodes.copy(), None
                while before is None or (root != before).any():
                    before = root.copy()
                    np.minimum.at(root, left, before[right_at])
                    np.minimum.at(root, right_at, before[left])
                tied = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(links[tied]),
                                                  pa.array(root[tied])], ["node", "links", "root"])
    return run


def near_duplicate_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and ``kept``
    (whether that is its own).  Null labels, null, empty and zero vectors and those
    with null or non-finite components link with nothing; neither do vectors of
    different lengths.  Ids must be unique integers.  Other columns are ignored.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    vector = F.col(vector_column).cast("array<double>")
    given = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
                        F.concat_ws(":", F.size(vector), F.col(label_column).cast("string")).alias("label"),
                        F.col(label_column).isNotNull().alias("labelled"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = given.filter(F.col("labelled") & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors are equal keys.
    usable = usable.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    groups = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")).select(
        "label", "first", "copies", "vector").checkpoint()
    size = groups.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return rows.select(F.col(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col(id_column).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    cells = (groups.select("vector").mapInArrow(_moment_rows(size), "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell"))
    moments = cells["value"].to_numpy()[:size * size].reshape(size, size)
    values, turned = np.linalg.eigh((moments + moments.T) / 2)
    basis = spark.sparkContext.broadcast(np.ascontiguousarray(turned[:, np.argsort(-values)]))

    ordered = (groups.mapInArrow(_turned_rows(basis), "label string, first long, copies long, "
                                 "vector array<double>, lead double")
               .repartitionByRange("label", "lead", "first").sortWithinPartitions("label", "lead", "first"))
    tiles = ordered.mapInArrow(_tile_rows(size), "label string, low double, high double, ids binary, "
                               "copies binary, vectors binary").withColumn(
        "tile", F.monotonically_increasing_id()).checkpoint()
    # Vectors of length 1 at this cosine differ by no more in any direction.
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6
    ranges = tiles.select("label", "tile", "low", "high")
    near = ranges.alias("a").join(ranges.alias("b"), F.expr(
        f"a.label = b.label and a.tile <= b.tile and b.low - a.high <= {reach} and a.low - b.high <= {reach}"))
    near = near.select(F.col("a.tile").alias("tile_a"), F.col("b.tile").alias("tile_b"))

    def side(name: str) -> DataFrame:
        return tiles.select(*[F.col(c).alias(f"{c}_{name}") for c in ("tile", "ids", "copies", "vectors")])

    links = near.join(side("a"), "tile_a").join(side("b"), "tile_b").select(
        (F.col("tile_a") == F.col("tile_b")).alias("same"), "ids_a", "copies_a", "vectors_a",
        "ids_b", "copies_b", "vectors_b").mapInArrow(_link_rows(basis, cosine), "node long, links long, root long"
                                                     ).checkpoint()
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = (groups.drop("vector", "label").join(
        links.groupBy(F.col("node").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select("first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first").alias("component")))
    member = usable.join(groups.drop("copies"), ["label", "vector"]).select("id", "first")
    found = member.join(counted, "first").select(F.col("id").alias("_id"), "n_links", "component")
    return (rows.select(F.col(id_column)).join(found, F.col(id_column) == F.col("_id"), "left")
            .select(id_column, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", F.col(id_column)).cast("long").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def embeddings_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
