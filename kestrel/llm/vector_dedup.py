"""Near-duplicate vectors by product quantisation, without missing any.

Vectors lie in coarse inverted lists, each with a short code of its residual.
A vector is looked up in every list that could hold a near one; there, a table of
distances to the codewords gives its distance to each coded vector, and
those not ruled out by it are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.components import connected_components
from kestrel.session import KeptTable

LISTS = 64
SUBSPACES = 8
CODEWORDS = 64
#: Vectors that the lists and codewords are fitted to; every vector is then indexed.
SAMPLE_VECTORS = 8192
#: Members of a list and vectors looked up in it that are compared in one task.
MEMBERS, LOOKUPS = 2048, 4096
SLACK = 1e-6


@dataclass(frozen=True)
class Quantizer:
    centres: np.ndarray
    codewords: list[np.ndarray]
    edges: np.ndarray


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def _means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_quantizer(sample: np.ndarray, seed: int = 0) -> Quantizer:
    """Coarse centres of unit vectors, and codewords for each subspace of what is left after them."""
    rng = np.random.default_rng(seed)
    centres = np.unique(_means(sample, LISTS, rng), axis=0)
    left = sample - centres[_squared(sample, centres).argmin(1)]
    edges = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
    return Quantizer(centres, [_means(left[:, a:b], CODEWORDS, rng) for a, b in zip(edges[:-1], edges[1:], strict=True)],
                     edges)


def _units(vectors: pa.Array, n: int) -> np.ndarray:
    rows = np.asarray(vectors.flatten(), np.float64).reshape(n, -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable(vectors: DataFrame, vector: str, label: str) -> DataFrame:
    """The vectors that can have near ones: with a label, and finite components that are not all zero."""
    return vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & F.exists(vector, lambda x: x != 0)
                         & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _index(rows: DataFrame, quantizers: dict[int, Quantizer], reach: float) -> DataFrame:
    """Add to each row its list ``home``, residual ``code`` with its ``error``, and the lists to look it up in.

    If the nearest centre is c, a list with centre d is at least half the difference of squared distances to
    d and c, divided by the distance between c and d, away.  Of two lists, vectors of the first are looked up in the other.
    """
    shared = rows.sparkSession.sparkContext.broadcast(quantizers)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column("size").to_numpy()
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                x = _units(batch.column("vector"), batch.num_rows)
                fitted = shared.value[int(size)]
                distances = _squared(x, fitted.centres)
                home = distances.argmin(1)
                apart = np.sqrt(_squared(fitted.centres, fitted.centres))[home]
                away = (distances - distances.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)
                numbers = np.arange(len(fitted.centres))
                reached = ((away <= reach + SLACK) & (numbers > home[:, None])) | (numbers == home[:, None])
                left = x - fitted.centres[home]
                codes, error = np.zeros((len(x), len(fitted.codewords)), np.uint8), np.zeros(len(x))
                for k, words in enumerate(fitted.codewords):
                    far = _squared(left[:, fitted.edges[k]:fitted.edges[k + 1]], words)
                    codes[:, k] = far.argmin(1)
                    error += far.min(1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home, pa.int32()), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(np.sqrt(error)), pa.array([numbers[r] for r in reached], pa.list_(pa.int32()))],
                    names=[*batch.schema.names, "home", "code", "error", "lists"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(assign, f"{kinds}, home int, code binary, error double, lists array<int>")


def _near(lookups: np.ndarray, members: np.ndarray, codes: np.ndarray, error: np.ndarray, number: int,
          fitted: Quantizer, least_cosine: float) -> np.ndarray:
    """Which members are near which vectors looked up."""
    reach = np.sqrt(2 - 2 * least_cosine)
    left = lookups - fitted.centres[number]
    far = np.zeros((len(lookups), len(members)))
    for k, words in enumerate(fitted.codewords):
        far += _squared(left[:, fitted.edges[k]:fitted.edges[k + 1]], words)[:, codes[:, k]]
    possible = np.sqrt(far) <= reach + error[None, :] + SLACK
    near = np.zeros_like(possible)
    some = np.flatnonzero(possible.any(1))
    near[some] = possible[some] & (lookups[some] @ members.T >= least_cosine)
    return near


def _stars(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links, the first row it is connected to (-1: none)."""
    rows, columns = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for i in np.flatnonzero(near.any(1)):
        front = np.array([i]) if rows[i] < 0 else np.zeros(0, int)
        rows[front] = i
        while len(front):
            reached = np.flatnonzero(near[front].any(0) & (columns < 0))
            columns[reached] = i
            front = np.flatnonzero(near[:, reached].any(1) & (rows < 0))
            rows[front] = i
    return rows, columns


def near_vectors(vectors: DataFrame, key: str, vector: str, label: str, least_cosine: float) -> DataFrame:
    """``key`` of every row, ``n_links`` to other rows and the ``component`` it is in, named by its least key.

    Rows of equal label and length are linked if the cosine of their vectors is at least
    ``least_cosine``; cosines are taken in double precision.  Rows that are not
    :func:`comparable` have no links.  Repeated rows are linked like any others.
    """
    all_rows = KeptTable(vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
                         .withColumn("row", F.monotonically_increasing_id()), "numbered-vectors").read()
    rows = comparable(all_rows, "vector", "label").withColumn("size", F.size("vector")).drop("key")
    sizes = [r[0] for r in rows.select("size").distinct().collect()]
    quantizers = {}
    for size in sizes:
        sample = rows.where(F.col("size") == size).orderBy(F.xxhash64("row"), "row").limit(SAMPLE_VECTORS).select("vector")
        table = sample.toArrow().column(0).combine_chunks()
        quantizers[size] = fit_quantizer(_units(table, len(table)))
    indexed = KeptTable(_index(rows, quantizers, float(np.sqrt(2 - 2 * least_cosine))), "vector-index").read()

    place = ["label", "size", "list"]
    members = indexed.withColumn("list", F.col("home")).drop("lists")
    lookups = indexed.withColumn("list", F.explode("lists")).drop("lists", "code", "error")
    counts = (members.select(*place, F.lit(1).alias("m"), F.lit(0).alias("q"))
              .unionByName(lookups.select(*place, F.lit(0).alias("m"), F.lit(1).alias("q"))).groupBy(*place)
              .agg(F.ceil(F.sum("m") / MEMBERS).cast("int").alias("m_parts"),
                   F.ceil(F.sum("q") / LOOKUPS).cast("int").alias("q_parts")).where("m_parts > 0"))
    m_part, q_part = (F.pmod(F.xxhash64("row"), n).cast("int") for n in ("m_parts", "q_parts"))
    every_m, every_q = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("m_parts", "q_parts"))
    cells = (members.join(counts, place).withColumn("m_part", m_part).withColumn("q_part", every_q)
             .unionByName(lookups.join(counts, place).withColumn("q_part", q_part).withColumn("m_part", every_m),
                          allowMissingColumns=True).drop("m_parts", "q_parts"))
    shared = vectors.sparkSession.sparkContext.broadcast(quantizers)

    def compare(cell: pa.Table) -> pa.Table:
        is_member = cell.column("code").is_valid()
        member, lookup = cell.filter(is_member).combine_chunks(), cell.filter(pc.invert(is_member)).combine_chunks()
        if not member.num_rows or not lookup.num_rows:
            return pa.table({"row": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
        number, size = cell.column("list")[0].as_py(), cell.column("size")[0].as_py()
        m, q = (_units(x.column("vector").combine_chunks(), x.num_rows) for x in (member, lookup))
        m_row, q_row = (x.column("row").to_numpy() for x in (member, lookup))
        codes = np.frombuffer(b"".join(member.column("code").to_pylist()), np.uint8).reshape(len(m), -1)
        near = _near(q, m, codes, member.column("error").to_numpy(), number, shared.value[size], least_cosine)
        near &= q_row[:, None] != m_row[None, :]
        # Within a list each vector is looked up itself; between lists a link is found from one side only.
        across = lookup.column("home").to_numpy() != number
        q_star, m_star = _stars(near)
        n = np.concatenate([near.sum(1), near[across].sum(0)])
        star = np.concatenate([q_star, m_star])
        linked = star >= 0
        return pa.table({"row": np.concatenate([q_row, m_row])[linked], "n": n[linked].astype(np.int64),
                         "to": q_row[star[linked]]})

    found = KeptTable(cells.groupBy(*place, "m_part", "q_part").applyInArrow(compare, "row bigint, n bigint, to bigint"),
                      "vector-links").read()
    groups = connected_components(found, "row", "to")
    named = (all_rows.select("key", "row").join(found.groupBy("row").agg(F.sum("n").alias("n_links")), "row", "left")
             .join(groups.withColumnRenamed("node", "row"), "row", "left"))
    named = KeptTable(named.withColumn("component", F.coalesce("component", "row")), "vector-groups").read()
    least = named.groupBy("component").agg(F.min("key").alias("least"))
    return named.join(least, "component").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("least").alias("component"))
