"""Spread a search of many queries over all vectors across the cluster.

Vectors are sharded by their nearest centre, and a crowded centre's by hash, so every shard is bounded
and lies in a ball. A task indexes one shard, searches it for a block of the queries that were sent
there, and returns only each query's best few, which are then merged.

A query first searches the shard where it would live itself, and its k-th score there becomes its bar.
The other shards follow in waves that grow. A query is sent only to those whose ball could reach its
bar, which rises after every wave. On clustered vectors that leaves a few shards, however many there are.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.functions.vectors import from_matrix, to_matrix
from pairwright.operators.cells import MAX_KMEANS_ROWS, CoarseQuantiser
from pairwright.operators.partitioning import shuffle_parallelism
from pairwright.operators.sampling import bounded_sample
from pairwright.operators.skew import (
    BYTES_PER_NARROW_ROW,
    explode_blocks,
    lookup_join,
    with_blocks,
)
from pairwright.sources.storage import materialise, stage_table

# Takes some queries, a matrix of the shard's rows that each may find, and the worst score that each still
# wants or NaN. Returns the best results of all as three arrays: the query, the row and the score.
Search = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

SHARD_ROWS = 16_384
BLOCK_ROWS = 65_536
WAVE_GROWTH = 8
# The balls of a wave are broadcast, so it has at most this many bytes of them.
MAX_WAVE_BYTES = 32 * 2**20

_MIN_BLOCK_ROWS = 32
_SAMPLE_PER_CENTRE = 64
# Only this many leading components decide where a vector lives. Balls always take in all.
_MAX_CLUSTERING_DIMENSIONS = 512
_BOUNDS_PER_CHUNK = 1 << 21
# Queries search a shard together, as many as keep their working matrices in the processor's cache.
_PAIRS_PER_CHUNK = 1 << 17
_BALL_SCHEMA = "shard long, centre array<double>, radius double"


@dataclass(frozen=True)
class SearchStrategy:
    """How to search inside a shard, and how to rule one out.

    ``build_index`` gets a shard as a matrix in the order of its ids. ``may_reach`` gets queries, their
    bars as a column, centres and radii, and tells by query and ball whether any vector in it could.
    """

    build_index: Callable[[np.ndarray], Search]
    may_reach: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    score_type: str
    highest_first: bool


def filter_finite_vectors(rows: DataFrame) -> DataFrame:
    """The ``vec_id`` and ``embedding`` of rows that have both, with no null or non-finite component."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vec_id = F.col("vec_id")
    return rows.select(vec_id.cast("bigint"), "embedding").filter(
        vec_id.isNotNull() & is_finite
    )


def search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    method: SearchStrategy,
    k: int,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Each query's ``k`` best as ``query_id``, ``rank``, ``vec_id`` and ``score``; ties by ``vec_id``.

    A query meets only vectors of its own length, and never its own id. Of rows that share an id, the
    smallest vector counts.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def best_of(found: DataFrame) -> DataFrame:
        order = F.desc("score") if method.highest_first else F.asc("score")
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
            .alias("rank")
        )
        return materialise(
            found.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= k)
        )

    # Ties go to smaller ids, so of equal vectors only the first k + 1 can be anyone's result.
    copy_no = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    leading = stage_table(
        _deduplicate_by_vec_id(vectors)
        .withColumn("copy_no", copy_no)
        .filter(F.col("copy_no") <= k + 1)
    )
    n, widest = leading.agg(
        F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
    ).first()
    n_centres = math.ceil(2 * n / shard_rows)
    area = _cluster_key(leading, n_centres, min(widest, _MAX_CLUSTERING_DIMENSIONS))
    blocks = with_blocks(
        leading.withColumn("area", area),
        "area",
        spread_by="vec_id",
        block_rows=shard_rows,
    )
    sharded = stage_table(
        blocks.select(F.xxhash64("area", "block").alias("shard"), "vec_id", "embedding")
    )
    asked = _deduplicate_by_vec_id(queries).withColumn(
        "home", F.xxhash64(area, F.lit(0))
    )

    at_home = asked.withColumns(
        {"bar": F.lit(None).cast(method.score_type), "shards": F.array("home")}
    )
    best = best_of(_search_shards(sharded, at_home, method, block_rows))
    if n_centres <= 1:
        return best
    balls = materialise(
        sharded.groupBy("shard").applyInArrow(_compute_bounding_ball, _BALL_SCHEMA)
    )
    n_shards = balls.count()
    for wave in _iter_shard_waves(
        n_shards, max(1, MAX_WAVE_BYTES // (8 * widest + BYTES_PER_NARROW_ROW))
    ):
        due = balls.filter(
            F.pmod("shard", n_shards).between(wave[0], wave[-1])
        ).toArrow()
        bars = (
            best.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "bar")
        )
        routed = _route_queries(asked.join(bars, "vec_id", "left"), due, method)
        best = best_of(
            best.drop("rank").union(_search_shards(sharded, routed, method, block_rows))
        )
    return best


def _deduplicate_by_vec_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _cluster_key(vectors: DataFrame, n_centres: int, width: int) -> Column:
    """A key for a vector's length and the nearest of some centres, which are fitted to a sample."""
    if n_centres <= 1:
        return F.xxhash64(F.size("embedding"))
    resized = F.slice(
        F.concat("embedding", F.array_repeat(F.lit(0.0), width)), 1, width
    )
    sampled = bounded_sample(
        vectors, "vec_id", min(MAX_KMEANS_ROWS, _SAMPLE_PER_CENTRE * n_centres)
    )
    sample = to_matrix(
        sampled.withColumn("embedding", resized)
        .toArrow()
        .sort_by("vec_id")["embedding"]
    )
    cells = CoarseQuantiser.fit(sample, n_centres, np.random.default_rng(DEFAULT_SEED))

    @F.arrow_udf("long")
    def nearest_centre(embeddings: pa.Array) -> pa.Array:
        return pa.array(cells.nearest(to_matrix(embeddings), 1)[:, 0])

    return F.xxhash64(F.size("embedding"), nearest_centre(resized))


def _compute_bounding_ball(shard: pa.Table) -> pa.Table:
    points = to_matrix(shard["embedding"]).astype(np.float64)
    centre = points.mean(axis=0, keepdims=True)
    radius = np.linalg.norm(points - centre, axis=1).max()
    return pa.table(
        {"shard": shard["shard"][:1], "centre": from_matrix(centre), "radius": [radius]}
    )


def _iter_shard_waves(n_shards: int, longest: int) -> Iterator[range]:
    done = 0
    while done < n_shards:
        wave = range(done, min(max(done, 2) * WAVE_GROWTH, done + longest, n_shards))
        done = wave.stop
        yield wave


def _route_queries(
    asked: DataFrame, balls: pa.Table, method: SearchStrategy
) -> DataFrame:
    """Add ``shards``: those of the ``balls``, other than its home, that a query cannot rule out."""
    shared = asked.sparkSession.sparkContext.broadcast(balls)

    def with_shards(queries: pa.RecordBatch, fitting: pa.Table) -> pa.RecordBatch:
        bars = queries["bar"].to_numpy(zero_copy_only=False)[:, None]
        shards = fitting["shard"].to_numpy()
        points = to_matrix(queries["embedding"]).astype(np.float64)
        centres = to_matrix(fitting["centre"])
        is_open = np.isnan(bars) | method.may_reach(
            points, bars, centres, fitting["radius"].to_numpy()
        )
        rows, columns = np.nonzero(
            is_open & (shards != queries["home"].to_numpy()[:, None])
        )
        offsets = np.searchsorted(rows, np.arange(len(queries) + 1))
        return queries.append_column(
            "shards", pa.ListArray.from_arrays(offsets, shards[columns])
        )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = pc.list_value_length(shared.value["centre"])
        for batch in batches:
            for width in pc.unique(widths):
                queries = batch.filter(
                    pc.equal(pc.list_value_length(batch["embedding"]), width)
                )
                fitting = shared.value.filter(pc.equal(widths, width))
                step = max(1, _BOUNDS_PER_CHUNK // len(fitting))
                for start in range(0, len(queries), step):
                    yield with_shards(queries.slice(start, step), fitting)

    return asked.mapInArrow(
        route, f"{asked.schema.toNullable().toDDL()}, shards array<long>"
    )


def _search_shards(
    sharded: DataFrame, routed: DataFrame, method: SearchStrategy, block_rows: int
) -> DataFrame:
    """Search each query's ``shards``. One without visitors stays where it is."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, method.score_type),
        )
        columns = zip(
            empty, *(_search(shard, block, method) if len(shard) and len(block) else ())
        )
        return pa.table(
            list(map(np.concatenate, columns)), ["query_id", "vec_id", "score"]
        )

    visits = materialise(routed).withColumn("shard", F.explode("shards")).drop("shards")
    loads = visits.groupBy("shard").count()
    cores = shuffle_parallelism(routed.sparkSession)
    n_visited, n_visits = loads.agg(F.count("*"), F.sum("count")).first()
    # Every block costs a copy of its shard and of its index, so blocks are small only to fill idle cores.
    size = min(block_rows, max(_MIN_BLOCK_ROWS, math.ceil((n_visits or 0) / cores)))
    sizes = loads.select(
        "shard", F.ceil(F.col("count") / size).cast("int").alias("n_blocks")
    )
    table_bytes = n_visited * BYTES_PER_NARROW_ROW

    def tiled(rows: DataFrame, block: Column) -> GroupedData:
        sized = lookup_join(
            rows, sizes, "shard", table_bytes=table_bytes, spread_by="vec_id"
        )
        tiles = sized.withColumn("block", block).withColumn(
            "tile", F.xxhash64("shard", "block")
        )
        # Tiles are small and slow, so their tasks are counted here rather than merged by size.
        return (
            tiles.drop("shard", "block", "n_blocks")
            .repartition(2 * cores, "tile")
            .groupBy("tile")
        )

    shards = tiled(sharded, explode_blocks(F.col("n_blocks")))
    both = shards.cogroup(tiled(visits, F.pmod(F.hash("vec_id"), "n_blocks")))
    return both.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {method.score_type}"
    )


def _search(
    shard: pa.Table, block: pa.Table, method: SearchStrategy
) -> Iterator[tuple]:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    search = method.build_index(to_matrix(shard["embedding"]))
    query_ids = block["vec_id"].to_numpy()
    queries = to_matrix(block["embedding"]).astype(np.float64)
    bars = block["bar"].to_numpy().astype(np.float64)
    step = max(1, _PAIRS_PER_CHUNK // len(shard))
    for start in range(0, len(block), step):
        some = slice(start, start + step)
        askers, rows, scores = search(
            queries[some], query_ids[some, None] != ids, bars[some]
        )
        yield query_ids[some][askers], ids[rows], scores
