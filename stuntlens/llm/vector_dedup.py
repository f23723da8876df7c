"""Near-duplicate embedding vectors by an inverted multi-index.

Two independent codebooks, one for each half of the vectors, form a grid of cells. A vector
lies in the cell of its nearest centroids and visits other cells in the order of their distance
from it, that is from the planes between its own centroids and theirs, as far as a linked vector
can lie. Vectors that meet in a cell are then compared exactly, in double precision.

A target recall below 1 saves visits, but holds only for vectors that differ in random directions:
at the least cosine, such vectors lie only a little apart across any one plane. Vectors that vary in
few directions lose more links.

Equal vectors are joined first and compared once. A visit sends a vector to another task, which costs as
much as comparing it with a thousand others, so cells are large; they are compared in slices that fit
a processor's cache. Crowded cells are parted among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stuntlens.llm.text_arrays import list_column
from stuntlens.operators.components import connected_components
from stuntlens.work import ensure_checkpoint_dir

SAMPLE_VECTORS = 10_000  # the codebooks are fitted on at most so many; every vector is indexed
CELL_VECTORS = 4000  # of a label, wished for in a cell
SAMPLE_PER_CENTROID = 16
TASK_HOSTS, TASK_GUESTS = 8000, 16000  # vectors of a cell, and vectors compared with them, in one task
SLICE = 1000
ROUNDING = 1e-5  # outweighs the error of a cosine in single precision


def _units(width: int):
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, keys = [], []
            for values in batch.column("embedding").to_pylist():
                vector = np.zeros(width)
                vector[:len(values)] = [np.nan if v is None else v for v in values]
                with np.errstate(all="ignore"):
                    unit = vector / np.abs(vector).max() if width else vector
                    unit = unit / np.sqrt(unit @ unit)
                good = width > 0 and np.isfinite(unit).all() and np.isfinite(vector).all()
                made.append(unit if good else np.zeros(0))
                keys.append(hashlib.blake2b((vector + 0.0).tobytes(), digest_size=16).digest() if good else None)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                                   "content": pa.array(keys, pa.binary()),
                                   "unit": list_column(made, pa.float64())})
    return units


def fit_codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids of points by k-means; fewer than `size` if points repeat."""
    rng = np.random.default_rng(7)
    centres = np.unique(points[rng.permutation(len(points))[:size]], axis=0)
    for _ in range(rounds):
        near = _squared_distances(points, centres).argmin(1)
        for k in np.unique(near):
            centres[k] = points[near == k].mean(0)
    return np.unique(centres, axis=0)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def _least_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own centroid, and how near (squared) any point of each other centroid's cell
    can be to it."""
    away = _squared_distances(points, centres)
    own = away.argmin(1)
    apart = np.sqrt(_squared_distances(centres, centres))
    np.fill_diagonal(apart, 1)
    to_plane = (away - away[np.arange(len(points)), own][:, None]) / (2 * apart[own])
    return own, np.maximum(to_plane - 1e-9, 0) ** 2


def visiting_distance(least_cosine: float, dimensions: int, target_recall: float) -> float:
    """How far (squared) a cell may lie away for the target recall; a recall of 1 visits every cell
    that can hold a linked vector."""
    apart = 2 - 2 * least_cosine
    if target_recall >= 1:
        return apart + 1e-9
    return apart * min(1.0, NormalDist().inv_cdf(target_recall) ** 2 / dimensions) + 1e-9


def _visits(books: tuple[np.ndarray, np.ndarray], reach: float):
    """Rows for a vector's own cell and, of the others it must visit, those numbered below it:
    of two linked vectors, the one in the higher cell visits the other."""
    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half, grid = books[0].shape[1], len(books[1])
        for batch in batches:
            if not len(batch):
                continue
            units = batch.column("unit").flatten().to_numpy().reshape(len(batch), -1)
            (i, first), (j, second) = (_least_distances(x, book) for x, book in
                                       zip((units[:, :half], units[:, half:]), books))
            rows, cells = [], []
            for k, home in enumerate((i * grid + j).tolist()):
                a, b = np.flatnonzero(first[k] <= reach), np.flatnonzero(second[k] <= reach)
                far = first[k][a][:, None] + second[k][b]
                order = np.argsort(far, axis=None)[:np.count_nonzero(far <= reach)]  # nearest first
                seen = (a[:, None] * grid + b).ravel()[order]
                seen = np.concatenate([[home], seen[seen < home]])
                rows.append(np.full(len(seen), k))
                cells.append(seen)
            rows = np.concatenate(rows)
            home = np.concatenate([np.arange(len(c)) == 0 for c in cells])
            yield pa.record_batch({
                **{name: batch.column(name).take(pa.array(rows)) for name in ("vec_id", "label", "copies", "unit")},
                "cell": pa.array(np.concatenate(cells), pa.int64()), "home": pa.array(home)})
    return visits


def _compared(met: DataFrame) -> DataFrame:
    """Each row of a cell once for every task (`hosts`, `guests`) that it takes part in.

    A cell's own vectors are its hosts. They are compared with its guests, which are all vectors that
    meet there, so two hosts of a cell are compared from either side.
    """
    parts = met.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / TASK_HOSTS).cast("int").alias("host_parts"),
        F.ceil(F.count("*") / TASK_GUESTS).cast("int").alias("guest_parts")).where("host_parts > 0")
    numbers = [F.sequence(F.lit(0), F.col(c) - 1) for c in ("host_parts", "guest_parts")]
    tasks = F.flatten(F.transform(numbers[0], lambda h: F.transform(
        numbers[1], lambda g: F.struct(h.alias("hosts"), g.alias("guests")))))
    return met.join(parts, ["label", "cell"]).withColumns({
        "as_host": F.when(F.col("home"), F.pmod(F.xxhash64("vec_id"), "host_parts")).otherwise(-1),
        "as_guest": F.pmod(F.xxhash64("vec_id"), "guest_parts"),
    }).withColumn("task", F.explode(F.filter(
        tasks, lambda t: (t["hosts"] == F.col("as_host")) | (t["guests"] == F.col("as_guest"))))).select(
        "vec_id", "label", "copies", "unit", "cell", "home", "task.hosts", "task.guests",
        (F.col("task.hosts") == F.col("as_host")).alias("host"), (F.col("task.guests") == F.col("as_guest")).alias("guest"))


def _pair_roots(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a link matrix, the smallest id that its links lead to."""
    none = np.iinfo(np.int64).max
    while True:
        low = np.minimum(ids, np.where(linked, others, none).min(1))
        far = np.minimum(others, np.where(linked, low[:, None], none).min(0))
        if (low == ids).all() and (far == others).all():
            return low, far
        ids, others = low, far


def _compare(least_cosine: float):
    def compare(rows: pa.Table) -> pa.Table:
        ids, copies, home, host, guest = (rows[c].to_numpy() for c in ("vec_id", "copies", "home", "host", "guest"))
        units = rows["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        short = units.astype(np.float32)
        hosts, guests = np.flatnonzero(host), np.flatnonzero(guest)
        found = [np.zeros((3, 0), np.int64)]
        for i in range(0, len(hosts), SLICE):
            for j in range(0, len(guests), SLICE):
                a, b = hosts[i:i + SLICE], guests[j:j + SLICE]
                near = short[a] @ short[b].T >= least_cosine - ROUNDING
                near &= a[:, None] != b
                if not near.any():
                    continue
                a, b = a[near.any(1)], b[near.any(0)]
                linked = (units[a] @ units[b].T >= least_cosine) & (a[:, None] != b)
                low, far = _pair_roots(linked, ids[a], ids[b])
                back = np.where(home[b], 0, copies[a] @ linked)  # hosts count their links as hosts
                found += [np.stack([ids[a], linked @ copies[b], low]), np.stack([ids[b], back, far])]
        return pa.table(dict(zip(("vec_id", "links", "root"), np.concatenate(found, axis=1))))
    return compare


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.98, target_recall: float = 1.0) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of vectors (vec_id, embedding, label;
    more columns are ignored).

    Two vectors are linked if their labels are equal and not null and their cosine is at least
    `least_cosine`. component_id is the smallest vec_id that links lead to. Vectors that are
    null, zero, or hold nulls or values that are not finite link with nothing; a shorter vector
    counts as if zeros followed.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", "embedding")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width += width % 2
    units = vectors.where("label IS NOT NULL AND embedding IS NOT NULL").withColumn(
        "label", F.xxhash64("label")).mapInArrow(
        _units(width), "vec_id long, label long, content binary, unit array<double>"
    ).where("content IS NOT NULL").checkpoint()
    classes = units.groupBy("label", "content").agg(
        F.min("vec_id").alias("same"), F.count("*").alias("copies")).checkpoint()
    distinct = units.join(classes.select(F.col("same").alias("vec_id"), "copies"), "vec_id").select(
        "vec_id", "label", "copies", "unit")

    n, labels = classes.agg(F.count("*"), F.count_distinct("label")).first()
    sample = np.array([r.unit for r in distinct.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).collect()])
    members = units.join(classes, ["label", "content"]).select("vec_id", "same", "copies")
    if n:
        size = max(1, min(int(np.ceil(np.sqrt(n / labels / CELL_VECTORS))), len(sample) // SAMPLE_PER_CENTROID))
        books = tuple(fit_codebook(half, size) for half in np.split(sample, 2, axis=1))
        met = distinct.mapInArrow(
            _visits(books, visiting_distance(least_cosine, width, target_recall)),
            "vec_id long, label long, copies long, unit array<double>, cell long, home boolean")
        found = _compared(met).groupBy("label", "cell", "hosts", "guests").applyInArrow(_compare(least_cosine), "vec_id long, links long, root long").checkpoint()
    else:
        found = vectors.sparkSession.createDataFrame([], "vec_id long, links long, root long")
    roots = connected_components(found, "vec_id", "root").withColumnRenamed("node", "same")
    links = found.groupBy(F.col("vec_id").alias("same")).agg(F.sum("links").alias("links"))
    placed = members.join(links, "same", "left").join(roots, "same", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "same").alias("component_id"))
    return vectors.select("vec_id").join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
