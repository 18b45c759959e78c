"""Near-duplicate vectors by sorted passes of random projections.

Each pass gives every vector the signs of its products with random directions, as one number, and sorts by it: near
vectors mostly agree in the leading signs and so stand close together.  Each is compared with the ``window`` vectors or
more before it.  A pass misses pairs that an early sign tells apart, so passes with new directions follow, as many as
the wanted recall takes at this number of vectors.

Very many copies of one vector must neither fill the windows nor be compared with each other.  Equal vectors are
merged first.  Of a dense group of near copies, those within half the allowed angle of its centre are all linked to each
other by the triangle inequality; such a core is counted, and only links that leave it are looked for one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.components import linked_components
from lakeledger.operators.ranking import global_row_number
from lakeledger.storage import store

_SIGNS = 63
#: Passes that look for dense groups; a group too large for one window is found in parts, which other passes join.
_CORE_PASSES = 3


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, shorter ones filled with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    # Scaled first, so that squares of very large or small components stay finite.
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _windows(nodes: DataFrame, seed: int, window: int) -> DataFrame:
    """Nodes in blocks of ``window`` by the order of one pass; each block also gets the block before it (``earlier``)."""
    def sign(frames):
        for frame in frames:
            units = _units(frame["vector"])
            directions = np.random.default_rng(seed).standard_normal((units.shape[1], _SIGNS))
            frame["signs"] = (units @ directions > 0) @ (1 << np.arange(_SIGNS)[::-1])
            yield frame

    schema = ", ".join(f"{c} {t}" for c, t in nodes.dtypes)
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = global_row_number(nodes.mapInPandas(sign, f"{schema}, signs long"), ["signs", "node"], "place", tasks)
    own = F.floor((F.col("place") - 1) / window)
    return placed.drop("signs").withColumn("_own", own).withColumn("block", F.explode(F.array(own, own + 1))).withColumn(
        "earlier", F.col("block") > F.col("_own")).drop("_own")


def _cosines(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """A block's rows in order, and the cosines of each with all before it; others are -2."""
    frame = frame.sort_values("place")
    units, begin = _units(frame["vector"]), int(frame["earlier"].sum())
    return frame, np.where(np.tri(len(frame), len(frame), -1, bool)[begin:], units[begin:] @ units.T, -2)


def _cores(nodes: DataFrame, threshold: float, window: int) -> DataFrame:
    """Add ``core`` to nodes that are within half the allowed angle of the centre of a dense group; else NULL."""
    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame, cosines = _cosines(frame)
        close = cosines >= (1 + threshold) / 2  # as near as members at half the angle from a centre usually are
        found, ids = close.any(1), frame["node"].to_numpy()
        return pd.DataFrame({"a": ids[len(ids) - len(close):][found], "b": ids[close.argmax(1)[found]]})

    links = None
    for seed in range(_CORE_PASSES):
        found = store(_windows(nodes.select("node", "vector"), seed, window).groupBy("block").applyInPandas(link, "a long, b long"))
        links = found if links is None else links.unionAll(found)
    grouped = store(nodes.join(linked_components(links).toDF("node", "core"), "node", "left"))

    width = nodes.agg(F.max(F.size("vector"))).first()[0] or 0
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = grouped.withColumn("unit", F.transform("vector", lambda x: x / length))
    centres = unit.where("core is not null").groupBy("core").agg(F.array(*(
        F.coalesce(F.sum(F.get("unit", F.lit(i))), F.lit(0.0)) for i in range(width))).alias("centre"))

    def product(left: str, right: str) -> F.Column:
        return F.aggregate(F.zip_with(left, right, lambda x, y: F.coalesce(x, F.lit(0.0)) * y), F.lit(0.0), lambda total, x: total + x)

    near = product("unit", "centre") >= math.sqrt((1 + threshold) / 2) * (1 + 1e-9) * F.sqrt(product("centre", "centre"))
    return store(unit.join(centres, "core", "left").select("node", "vector", "copies", F.when(near, F.col("core")).alias("core")))


def passes_needed(vectors: int, threshold: float, window: int, recall: float) -> int:
    """Passes until a pair right at the threshold has shared a window with probability ``recall``."""
    signs = max(0.0, math.log2(max(1, vectors) / window))  # leading signs that two vectors of a window have in common
    once = (1 - math.acos(threshold) / math.pi) ** signs
    return 1 if once >= recall else math.ceil(math.log(1 - recall) / math.log(1 - once))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, window: int = 1024, recall: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, vector): its near duplicates by cosine.

    ``n_links`` counts the other rows found with a cosine of at least ``threshold``; none below it counts.
    ``component_id`` is the smallest vec_id reached by links, the row's own included, and ``kept`` is whether it is the
    row's own.  Of the pairs right at the threshold a share of ``recall`` is expected to be found, of nearer ones more;
    up to ``window`` different vectors are all compared.

    Vectors that are NULL, zero or hold NULL or non-finite components link with nothing.  Repeated rows and ids are rows
    of their own; missing components of shorter vectors count as 0.  Other columns are ignored.
    """
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    nodes = store(rows.where(usable).groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("lowest"))
                  .withColumn("node", F.monotonically_increasing_id()))
    cored = _cores(nodes.select("node", "vector", "copies"), threshold, window)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame, cosines = _cosines(frame)
        ids, core = frame["node"].to_numpy(), frame["core"].fillna(-1).to_numpy(np.int64)
        begin = len(ids) - len(cosines)
        row, other = np.nonzero((cosines >= threshold) & ((core[begin:, None] != core) | (core[begin:, None] < 0)))
        pair = np.sort(np.stack([ids[row + begin], ids[other]]), axis=0)
        return pd.DataFrame({"a": pair[0], "b": pair[1]})

    links = None
    for seed in range(passes_needed(nodes.count(), threshold, window, recall)):
        found = store(_windows(cored.select("node", "vector", "core"), seed, window).groupBy("block").applyInPandas(compare, "a long, b long"))
        links = found if links is None else links.unionAll(found)
    links = store(links.distinct())

    sizes = cored.select("node", "core", "copies")
    both = links.unionAll(links.select("b", "a"))
    outside = both.join(sizes.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("outside"))
    inside = sizes.where("core is not null").groupBy("core").agg(F.sum("copies").alias("inside"), F.min("node").alias("first"))
    groups = linked_components(links.unionAll(sizes.join(inside, "core").select("node", "first")))
    labelled = store(nodes.select("node", "vector", "lowest", "copies").join(sizes.select("node", "core"), "node").join(
        inside, "core", "left").join(outside, "node", "left").join(groups, "node", "left").select(
        "vector", "lowest", F.coalesce("component", "node").alias("component"),
        (F.coalesce("inside", "copies") + F.coalesce("outside", F.lit(0)) - 1).alias("n_links")))
    lowest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = rows.where(usable).join(labelled.join(lowest, "component").select("vector", "n_links", "component_id"), "vector").select(
        "vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
