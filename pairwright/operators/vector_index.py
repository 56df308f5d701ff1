"""A persisted index of question embeddings for approximate nearest neighbour search.

The index is a table of ``ProductQuantiser`` codes sorted by cell, about 30 bytes per 64-dimensional embedding.
The original embeddings are stored alongside it in the same order. A search broadcasts the query vectors
(probes), so the index is never shuffled, and reads only the probed cells. Cosine estimates from the codes
prune questions that cannot reach the top k; the remaining candidates are reranked by exact cosine.

Updates are incremental: each writes a segment of new rows and a list of tombstones for rows deleted from
earlier segments. Readers broadcast the tombstones. If they would exceed the broadcast limit, or there would
be too many segments, the update compacts all segments into one instead.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.functions.runs import grouped_runs
from pairwright.functions.vectors import cosine, from_matrix, to_matrix
from pairwright.operators import skew
from pairwright.operators.cells import MAX_KMEANS_ROWS, CoarseQuantiser
from pairwright.operators.neighbours import (
    best_matches,
    directions,
    nearest_to_probes,
    usable_points,
)
from pairwright.operators.product_codes import ProductQuantiser, on_grid
from pairwright.operators.sampling import bounded_sample
from pairwright.sources.storage import join_path, materialise, read_file, write_new_file
from pairwright.sources.versions import Version

# Maximum number of exact searches used to calibrate how many cells to probe per query.
CALIBRATION_QUERIES = 500
# Maximum number of cells in the IN filter that is pushed down to the Parquet scan.
MAX_LISTED_CELLS = 10_000
MAX_SEGMENTS = 8

_CODE_SCHEMA = (
    "cell long, qid long, code binary, factor float, error float, copy_no int"
)
_VECTOR_SCHEMA = "cell long, qid long, embedding array<float>"
_BOUND_SCHEMA = "id long, cell long, qid long, lower float, upper float"
_RETIRED_SCHEMA = "segment int, qid long"
_METADATA_FIELDS = (
    "width",
    "n_questions",
    "n_visits",
    "earlier_segments",
    "n_retired",
    "lost_copies",
)
_QUERIES_PER_CHUNK = 128


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Each code byte encodes ``part_width`` dimensions.

    By default n questions get sqrt(n) cells. Centroids and codebooks are fitted on at most ``max_fit_rows``
    questions, and then all questions are indexed. The number of cells to probe is calibrated to reach the
    target ``recall`` at ``k``.
    """

    part_width: int = 4
    n_cells: int | None = None
    max_fit_rows: int = MAX_KMEANS_ROWS
    k: int = 10
    recall: float = 0.95
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class VectorIndex:
    """A saved version of the index. Only the centroids and codebooks are held in memory.

    Rows are stored in this version and in those listed in ``earlier_segments``; ``n_retired`` of them are
    tombstoned. ``lost_copies`` is an upper bound on the tombstoned rows in any group of identical vectors.
    """

    version: Version
    quantiser: ProductQuantiser
    width: int
    n_questions: int
    n_visits: int
    earlier_segments: Sequence[str] = ()
    n_retired: int = 0
    lost_copies: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load the latest version of the index in ``folder``. Raises if there is none."""
        version = Version.latest(spark, folder)
        quantiser = ProductQuantiser.from_bytes(
            read_file(spark, version.path("quantiser.npz"))
        )
        return cls(version, quantiser, **version.facts())

    def codes(self) -> DataFrame:
        """Return the quantised codes, one row per question."""
        return self._current("codes", _CODE_SCHEMA).drop("segment")

    def vectors(self) -> DataFrame:
        """Return the original embeddings stored alongside the codes."""
        return self._current("vectors", _VECTOR_SCHEMA).drop("segment")

    def update(
        self, questions: DataFrame, remove_others: bool = False
    ) -> "VectorIndex":
        """Upsert questions by ``qid`` as a new version, deleting those whose ``embedding`` is invalid.

        With ``remove_others``, questions missing from the input are deleted too. Centroids and codebooks are
        not refitted, so rebuild when the encoder changes or the table has grown several times over. Changes
        are detected with a 64-bit hash of each vector, and nothing is written if there are none. Run one
        update at a time; readers of earlier versions are unaffected.
        """
        points = usable_points(questions, "qid", self.width)
        changes = self._differences(
            points, None if remove_others else questions.select("qid").distinct()
        )
        n_retired, n_changes = changes.agg(F.count("segment"), F.count("*")).first()
        if not n_changes:
            return self
        deletes = changes.filter("segment IS NOT NULL")
        inserts = changes.filter("segment IS NULL")
        added = _assign_cells(
            points.join(inserts.select("qid").toDF("id"), "id", "left_semi"),
            self.quantiser,
        )
        version = Version.begin(self.version.spark, self.version.folder)
        n_questions = self.n_questions + n_changes - 2 * n_retired
        updated = VectorIndex(
            version, self.quantiser, self.width, n_questions, self.n_visits
        )

        segments = [*self.earlier_segments, self.version.name]
        n_retired = self.n_retired + n_retired
        if len(segments) >= MAX_SEGMENTS or not skew.fits_broadcast(
            n_retired * skew.BYTES_PER_NARROW_ROW
        ):
            unchanged = self.vectors().join(deletes, "qid", "left_anti")
            _write_segment(version, added.unionByName(unchanged), self.quantiser)
            return updated._published()
        _write_segment(version, added, self.quantiser)
        self._retired().union(deletes.select("segment", "qid")).write.parquet(
            version.path("retired")
        )
        lost_copies = self.lost_copies + (
            deletes.groupBy("fingerprint").count().agg(F.max("count")).first()[0] or 0
        )
        return replace(
            updated,
            earlier_segments=segments,
            n_retired=n_retired,
            lost_copies=lost_copies,
        )._published()

    def search(
        self,
        probes: DataFrame,
        k: int = 10,
        n_visits: int | None = None,
        n_errors: float = 1.5,
    ) -> DataFrame:
        """Return the approximate top ``k`` questions per valid query: probe_id, qid, place and exact cosine.

        A candidate is pruned if its upper bound is below the lower bounds of ``k`` others, where the bounds
        are ``n_errors`` standard errors from the estimate; the shortlist has no other limit. A query whose
        cells hold fewer than ``k`` questions falls back to scanning all cells. Ties go to the smaller qid,
        and each query's results are independent of the other queries.
        """
        queries = materialise(usable_points(probes, "probe_id", self.width).distinct())
        n_cells = len(self.quantiser.cells)
        n_queries = queries.count()
        n_visits = min(n_visits or self.n_visits, n_cells)
        candidates = self.shortlist(queries, n_queries, k, n_visits, n_errors)
        if n_visits < n_cells:
            complete_ids = candidates.groupBy("id").count().filter(F.col("count") >= k)
            retry_queries = materialise(queries.join(complete_ids, "id", "left_anti"))
            candidates = candidates.union(
                self.shortlist(
                    retry_queries, retry_queries.count(), k, n_cells, n_errors
                )
            )

        query_bytes = n_queries * (4 * self.width + skew.BYTES_PER_NARROW_ROW)
        candidate_vectors = self._with_embeddings(candidates).withColumnRenamed(
            "embedding", "other"
        )
        joined = skew.lookup_join(
            candidate_vectors, queries, "id", table_bytes=query_bytes, spread_by="qid"
        )
        scored = joined.select("id", "qid", cosine(F.col("embedding"), F.col("other")))
        top_k = best_matches(scored.toDF("query", "match", "cosine"), k)
        return top_k.select("query", "match", "place", "cosine").toDF(
            "probe_id", "qid", "place", "cosine"
        )

    def shortlist(
        self, queries: DataFrame, n_queries: int, k: int, n_visits: int, n_errors: float
    ) -> DataFrame:
        """Return each candidate's ``id``, ``cell`` and ``qid``. Queries are batched to fit a broadcast."""
        n_batches = math.ceil(
            n_queries * (4 * self.width + 16 * n_visits) / skew.MAX_BROADCAST_BYTES
        )
        queries_with_cells = queries.withColumn(
            "cells", _nearest_cells(self.quantiser.cells, n_visits)
        )
        rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("lower")))
        results = [self.version.spark.createDataFrame([], _BOUND_SCHEMA).limit(0)]
        for batch_id in range(n_batches):
            query_batch = queries_with_cells.filter(
                F.pmod(F.xxhash64("id"), n_batches) == batch_id
            ).toArrow()
            if len(query_batch):
                bounds = materialise(self._bounds(query_batch, k, n_errors))
                ranked = bounds.select(
                    "id", F.col("lower").alias("bar"), rank.alias("place")
                )
                thresholds = ranked.filter(F.col("place") == k)
                candidates = bounds.join(thresholds, "id", "left").filter(
                    "bar IS NULL OR upper >= bar"
                )
                results.append(materialise(candidates.select(bounds.columns)))
        return reduce(DataFrame.union, results).select("id", "cell", "qid")

    def _current(self, table_name: str, schema: str) -> DataFrame:
        """Read a table's live rows from all segments, tagged with their ``segment`` number."""
        reader = self.version.spark.read.schema(schema)
        names = [*self.earlier_segments, self.version.name]
        tables = (
            reader.parquet(join_path(self.version.folder, name, table_name))
            for name in names
        )
        segments = (
            table.withColumn("segment", F.lit(number))
            for number, table in enumerate(tables)
        )
        df = reduce(DataFrame.union, segments)
        if not self.n_retired:
            return df
        return df.join(
            F.broadcast(self._retired()), ["segment", "qid"], "left_anti"
        ).select(df.columns)

    def _retired(self) -> DataFrame:
        paths = [self.version.path("retired")] if self.n_retired else []
        return self.version.spark.read.schema(_RETIRED_SCHEMA).parquet(*paths)

    def _differences(self, points: DataFrame, scope: DataFrame | None) -> DataFrame:
        """Diff ``points`` against the stored rows in ``scope``. ``segment`` is set for deletes, null for inserts."""
        fingerprint = F.xxhash64("embedding").alias("fingerprint")
        stored = self._current("vectors", _VECTOR_SCHEMA).select(
            "qid", fingerprint, "segment"
        )
        in_scope = stored if scope is None else stored.join(scope, "qid", "left_semi")
        incoming = points.select("id", fingerprint, F.lit(True)).toDF(
            "qid", "fingerprint", "is_given"
        )
        joined = in_scope.join(incoming.distinct(), ["qid", "fingerprint"], "full")
        return materialise(
            joined.filter("segment IS NULL OR is_given IS NULL").drop("is_given")
        )

    def _published(self) -> "VectorIndex":
        write_new_file(
            self.version.spark,
            self.version.path("quantiser.npz"),
            self.quantiser.to_bytes(),
        )
        self.version.publish({name: getattr(self, name) for name in _METADATA_FIELDS})
        return self

    def _bounds(self, queries: pa.Table, k: int, n_errors: float) -> DataFrame:
        """Compute cosine bounds over the probed cells. Each task prunes against its own running top ``k``."""
        query_cells = to_matrix(queries["cells"])
        quantiser = self.quantiser
        order = np.argsort(query_cells, axis=None)
        unit_vectors = on_grid(directions(queries["embedding"])).astype(np.float32)
        state = (
            queries["id"].to_numpy(),
            unit_vectors,
            query_cells.ravel()[order],
            order // query_cells.shape[1],
        )
        broadcast_state = self.version.spark.sparkContext.broadcast(state)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors, cells, query_indices = broadcast_state.value
            top_k = np.full((len(ids), k), -np.inf, np.float32)
            for (cell,), runs in grouped_runs(batches, "cell"):
                cell_queries = query_indices[
                    slice(*np.searchsorted(cells, [cell, cell + 1]))
                ]
                for entries in runs:
                    for start in range(0, len(cell_queries), _QUERIES_PER_CHUNK):
                        chunk = cell_queries[start : start + _QUERIES_PER_CHUNK]
                        lower, upper = _estimate_cosine_bounds(
                            quantiser, vectors[chunk], cell, entries, n_errors
                        )
                        top_k[chunk] = np.partition(
                            np.hstack([top_k[chunk], lower]), -k
                        )[:, -k:]
                        rows, columns = selected = np.nonzero(upper >= top_k[chunk, :1])
                        key_arrays = [
                            ids[chunk[rows]],
                            *entries.select(["cell", "qid"]).take(columns),
                        ]
                        names = ["id", "cell", "qid", "lower", "upper"]
                        yield pa.record_batch(
                            [*key_arrays, lower[selected], upper[selected]], names
                        )

        probed_codes = _filter_cells(self.codes(), np.unique(query_cells).tolist())
        return probed_codes.filter(F.col("copy_no") < k + self.lost_copies).mapInArrow(
            scan, _BOUND_SCHEMA
        )

    def _with_embeddings(self, candidates: DataFrame) -> DataFrame:
        if not skew.fits_broadcast(candidates.count() * skew.BYTES_PER_NARROW_ROW):
            return skew.salted_join(
                candidates, self.vectors().drop("cell"), "qid", spread_by="id"
            )
        cells = [
            row.cell
            for row in candidates.select("cell").distinct().take(MAX_LISTED_CELLS + 1)
        ]
        return _filter_cells(self.vectors(), cells).join(
            F.broadcast(candidates), ["cell", "qid"]
        )


def build_index(
    questions: DataFrame,
    width: int,
    folder: str,
    settings: IndexSettings = IndexSettings(),
) -> VectorIndex:
    """Index every ``qid`` whose ``embedding`` has ``width`` finite values, not all zero, as a new version.

    Duplicate rows are dropped. The embeddings are shuffled once, and a skewed cell spans several files.
    """
    version = Version.begin(questions.sparkSession, folder)
    points = usable_points(questions, "qid", width)
    n_questions = points.select("id").distinct().count()
    sampled = bounded_sample(
        points, "id", settings.max_fit_rows, settings.seed
    ).toArrow()
    train_vectors = (
        np.unique(directions(sampled["embedding"]), axis=0)
        if len(sampled)
        else np.zeros((1, width))
    )
    n_cells = settings.n_cells or max(1, math.isqrt(n_questions))
    quantiser = ProductQuantiser.fit(
        train_vectors, n_cells, settings.part_width, settings.seed
    )
    vectors = _write_segment(version, _assign_cells(points, quantiser), quantiser)
    n_visits = _calibrate_nprobe(vectors, width, quantiser.cells, settings)
    return VectorIndex(version, quantiser, width, n_questions, n_visits)._published()


def _assign_cells(points: DataFrame, quantiser: ProductQuantiser) -> DataFrame:
    return points.select(_nearest_cells(quantiser.cells, 1)[0], "*").toDF(
        "cell", "qid", "embedding"
    )


def _write_segment(
    version: Version, assigned_vectors: DataFrame, quantiser: ProductQuantiser
) -> DataFrame:
    """Write vectors and their codes sorted by cell, and return the vectors read back from storage."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _encode_batch(
                quantiser, batch.sort_by([("cell", "ascending"), ("qid", "ascending")])
            )

    ordered = (
        assigned_vectors.repartitionByRange("cell", "qid")
        .distinct()
        .sortWithinPartitions("cell", "qid")
    )
    ordered.write.parquet(version.path("vectors"))
    vectors = version.spark.read.schema(_VECTOR_SCHEMA).parquet(version.path("vectors"))
    fingerprinted = vectors.withColumn("fingerprint", F.xxhash64("embedding"))
    fingerprinted.mapInArrow(encode, _CODE_SCHEMA).write.parquet(
        version.path("codes"), compression="zstd"
    )
    return vectors


def _nearest_cells(cells: CoarseQuantiser, n: int) -> Column:
    @F.arrow_udf("array<long>")
    def nearest_cells(embeddings: pa.Array) -> pa.Array:
        return from_matrix(cells.nearest(on_grid(directions(embeddings)), n))

    return nearest_cells("embedding")


def _encode_batch(quantiser: ProductQuantiser, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Quantise a batch. ``copy_no`` counts its identical vectors with smaller qids, which rank first in ties."""
    codes, factors, errors = quantiser.encode(
        directions(batch["embedding"]), batch["cell"].to_numpy()
    )
    buffer = pa.py_buffer(codes.tobytes())
    packed = pa.Array.from_buffers(
        pa.binary(codes.shape[1]), len(codes), [None, buffer]
    )
    row_rank, min_rank = (
        pc.rank(batch["fingerprint"], tiebreaker=method) for method in ("first", "min")
    )
    columns = [
        packed.cast(pa.binary()),
        factors,
        errors,
        pc.subtract(row_rank, min_rank).cast(pa.int32()),
    ]
    names = ["cell", "qid", "code", "factor", "error", "copy_no"]
    return pa.record_batch([batch["cell"], batch["qid"], *columns], names)


def _estimate_cosine_bounds(
    quantiser: ProductQuantiser,
    queries: np.ndarray,
    cell: int,
    entries: pa.RecordBatch,
    n_errors: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate lower and upper bounds on the cosines between queries (rows) and index entries (columns)."""
    n_subvectors = len(quantiser.words)
    packed = pa.concat_arrays([entries["code"]]).buffers()[2]
    codes = np.frombuffer(packed, np.uint8, len(entries) * n_subvectors).reshape(
        -1, n_subvectors
    )
    estimates = quantiser.products(queries, cell, codes) * entries["factor"].to_numpy()
    margins = n_errors * entries["error"].to_numpy()
    return estimates - margins, estimates + margins


def _filter_cells(df: DataFrame, cells: list[int]) -> DataFrame:
    if len(cells) > MAX_LISTED_CELLS:
        return df
    return df.filter(f"cell IN ({','.join(map(str, cells))})" if cells else "false")


def _calibrate_nprobe(
    vectors: DataFrame, width: int, cells: CoarseQuantiser, settings: IndexSettings
) -> int:
    """Find how many cells to probe to reach the target recall, using exact search on sampled questions.

    Real queries may lack the near duplicates that indexed questions have, so the first ``k`` neighbours are ignored.
    """
    sampled = bounded_sample(vectors, "qid", CALIBRATION_QUERIES, settings.seed + 1)
    queries = sampled.groupBy("embedding").agg(F.min("qid").alias("probe_id")).toArrow()
    neighbours = nearest_to_probes(
        vectors.sparkSession.createDataFrame(queries), vectors, width, 2 * settings.k
    )
    ground_truth = F.broadcast(neighbours.filter(F.col("place") > settings.k))
    pairs = vectors.join(ground_truth, "qid").select("probe_id", "cell").toArrow()
    if not len(pairs):
        return len(cells)
    unit_vectors = on_grid(directions(queries["embedding"]))
    target_cells = pairs["cell"].to_numpy()
    query_indices = pc.index_in(pairs["probe_id"], queries["probe_id"]).to_numpy()
    n = 1
    while n < len(cells):
        if (cells.nearest(unit_vectors, n)[query_indices].T == target_cells).any(
            axis=0
        ).mean() >= settings.recall:
            return n
        n = math.ceil(1.25 * n)
    return len(cells)
