"""Near-duplicate embeddings by quantised tile products.

All vectors are compared, tile by tile. Inside a pair of tiles the unit vectors are
rounded to eight bits; the product of two rounded vectors differs from their
cosine by no more than their rounding errors, which are known for every vector.
Only pairs that may reach the threshold are computed again in full precision. A
tile pair returns link counts and one leader per vector, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.graph import components, stored

_ROWS = 1024
_EXACT = 1040  # so many products of two codes add up to less than 2**24, which single precision holds exactly


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit codes, their scale, and the length of what rounding lost."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale, axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Yield (i, j) index arrays of the rows of unit vectors ``a`` and ``b`` whose
    double-precision cosine reaches ``threshold``."""
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    slices = range(0, a.shape[1], _EXACT)
    rounding = 1e-6 * (len(slices) + 1)  # of the scaling and the sum, in single precision
    # With rounding errors e of the vectors x and y: |x.y - x'.y'| <= e_x + (1 + e_x) e_y.
    least = (threshold - rounding - ea[:, None]).astype(np.float32)
    slack = (eb * (1 + ea.max(initial=0))).astype(np.float32)
    qa, qb, sa, sb = (x.astype(np.float32) for x in (qa, qb, sa, sb.T))
    for at in range(0, len(a), _ROWS):
        rows = slice(at, at + _ROWS)
        bound = sum(qa[rows, k:k + _EXACT] @ qb[:, k:k + _EXACT].T for k in slices)  # of whole numbers
        bound *= sa[rows]
        bound *= sb
        bound += slack
        i, j = np.nonzero(bound >= least[rows])
        for k in range(0, len(i), 1 << 16):
            x, y = i[k:k + (1 << 16)] + at, j[k:k + (1 << 16)]
            sure = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
            yield x[sure], y[sure]


def near_vectors(vectors: DataFrame, threshold: float = 0.9, tile: int = 8192) -> DataFrame:
    """Group vectors (vec_id, embedding) by cosine similarity.

    Returns one row per input row: vec_id, n_links (other vectors with a cosine
    of ``threshold`` or more), component_id (the smallest vec_id reachable over
    links, itself included) and kept (vec_id = component_id). Null, empty and
    all-zero vectors, and those with null or non-finite components, link with
    nothing; neither do vectors of different lengths, nor rows without an id. Rows
    with equal id and vector count once; the links of different vectors under
    one id add up.
    """
    clean = F.transform("embedding", lambda x: F.coalesce(x.cast("double"), F.lit(float("nan"))))
    usable = vectors.select("vec_id", clean.alias("v")).where(
        "vec_id is not null and exists(v, x -> x <> 0) and forall(v, x -> not isnan(x) and abs(x) < double('infinity'))")
    rows = usable.distinct()
    tiles = 1 + rows.count() // tile
    own = F.pmod(F.xxhash64("vec_id", "v"), F.lit(tiles)).cast("int")
    placed = rows.withColumn("tile", own).select(
        "*", F.size("v").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other")).select(
        "vec_id", "v", "tile", "length", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"))
    id_type = vectors.schema["vec_id"].dataType

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        length, x, y = (k.as_py() for k in key)
        v = table.column("v").combine_chunks()
        unit = np.asarray(v.flatten()).reshape(-1, length)
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        side = table.column("tile").to_numpy()
        left, right = np.flatnonzero(side == x), np.flatnonzero(side == y)
        links, leader = np.zeros(len(unit), np.int64), np.arange(len(unit))
        for i, j in close_pairs(unit[left], unit[right], threshold):
            i, j = left[i], right[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, minlength=len(unit))
            if x != y:
                links += np.bincount(j, minlength=len(unit))
            for a, group in zip(*_grouped(i, j)):
                own = np.unique(leader[np.append(group, a)])
                if len(own) > 1:
                    leader[np.isin(leader, own)] = own[0]
        some = np.flatnonzero(links)
        ids = table.column("vec_id").combine_chunks()
        return pa.table({"vec_id": ids.take(pa.array(some)), "links": links[some], "leader": ids.take(pa.array(leader[some]))})

    schema = T.StructType([T.StructField("vec_id", id_type), T.StructField("links", T.LongType()), T.StructField("leader", id_type)])
    found = stored(placed.groupBy("length", "x", "y").applyInArrow(compare, schema), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("leader").alias("b")))
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(
        groups, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _grouped(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of sorted ``i``, and the ``j`` of each."""
    values, start = np.unique(i, return_index=True)
    return values, np.split(j, start[1:]) if len(values) else []
