"""A persisted table of pair features, updated incrementally from deliveries of new and corrected pairs.

The table is partitioned by split and bucketed by id. A refresh recomputes text features only for
changed texts, and never shuffles the wide stored rows.

Small updates are saved as a merge-on-read patch containing the changed rows and the new frequencies of
the affected questions. Once the patch grows too large, a refresh compacts the store: it recomputes all
frequencies from the ids alone and rewrites the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.operators import features
from pairwright.operators.cleaning import TEXT_COLUMNS, drop_null_texts
from pairwright.operators.features import FEATURES, FREQUENCY_FEATURES
from pairwright.operators.ordering import newest
from pairwright.operators.partitioning import shuffle_parallelism
from pairwright.operators.skew import BYTES_PER_NARROW_ROW, fits_broadcast
from pairwright.operators.splits import with_stable_split
from pairwright.sources.bucketed import read_bucketed, write_bucketed
from pairwright.sources.deliveries import PRECEDENCE
from pairwright.sources.schemas import PAIR_COLUMNS
from pairwright.sources.storage import join_path, materialise
from pairwright.sources.versions import Version

NEW, CHANGED, KEPT = "new", "changed", "kept"
# One task writes or joins a whole bucket. With the text vectors, this many rows take about 140 MB.
ROWS_PER_BUCKET = 250_000
MIN_BUCKETS = 8
DEFAULT_PATCH_SHARE = 0.05

_COLUMNS = (*PAIR_COLUMNS, *FEATURES, "text_digest", "status")
# Columns used for change detection, and columns derived only from the two raw texts.
_CONTENT_COLUMNS = ("qid1", "qid2", "is_duplicate", "text_digest")
_TEXT_DERIVED_COLUMNS = (
    *TEXT_COLUMNS,
    *(name for name in FEATURES if name not in FREQUENCY_FEATURES),
)
_NARROW_COLUMNS = ("id", *_CONTENT_COLUMNS, "status")
# An update affects the old and new questions on both sides of a pair.
_QUESTIONS_PER_UPDATE = 4
# One row per id ever delivered, including deleted ids: the latest record's origin and the initial content.
_LEDGER_SCHEMA = (
    "id bigint, origin struct<delivered_at: timestamp, file_id: bigint, record_no: int>, "
    "first struct<qid1: bigint, qid2: bigint, is_duplicate: int, text_digest: binary>"
)


class Patch(NamedTuple):
    """All changes since the store's last full write. Its ids and counts are small enough to broadcast.

    ``rows`` holds every updated pair without its frequencies; a null ``text_digest`` marks a deletion.
    ``counts`` holds the ``count`` by ``side`` and ``qid`` of every question affected by an update.
    """

    rows: DataFrame
    counts: DataFrame


@dataclass(frozen=True)
class FeatureStore:
    """A versioned feature store in ``folder``. Every change adds a version; earlier ones are retained."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(Version.published(self.spark, self.folder))

    def read(self) -> DataFrame:
        """Return the ``pair_features`` rows with ``split`` and ``status``. Raises if the store is missing.

        The status is relative to the initial version: ``new`` if the id was absent from it, ``changed``
        if a question id, a raw text or the label differs, and ``kept`` otherwise.
        """
        return apply_patch(*self._open(Version.latest(self.spark, self.folder)))

    def n_buckets(self) -> int:
        """Return the number of buckets.

        A table bucketed by id with the same count joins an unpatched store without a shuffle.
        """
        return Version.latest(self.spark, self.folder).facts()["n_buckets"]

    def create(
        self, pairs: DataFrame, stop_words: DataFrame, n_buckets: int | None = None
    ) -> None:
        """Write the initial version. The bucket count is permanent, and by default scales with the row count."""
        n_buckets = n_buckets or max(
            MIN_BUCKETS, math.ceil(pairs.count() / ROWS_PER_BUCKET)
        )
        annotated = pairs.withColumns(
            {"text_digest": _text_digest(), "status": F.lit(KEPT)}
        )
        df = features.pair_features(
            annotated, stop_words, keep=("text_digest", "status")
        )
        self._save(
            df, self.spark.createDataFrame([], _LEDGER_SCHEMA).limit(0), n_buckets
        )

    def refresh(
        self,
        records: DataFrame,
        stop_words: DataFrame,
        max_patch_share: float = DEFAULT_PATCH_SHARE,
    ) -> dict[str, int]:
        """Upsert valid delivered records and return the number of updated, recomputed and removed ids.

        The latest record per id by ``PRECEDENCE`` wins, even across refreshes, so refreshing is idempotent
        and independent of delivery order. If that record is missing either text, its pair is deleted.

        Updates since the last full write are stored as a patch while they are at most ``max_patch_share``
        of the base rows and small enough to broadcast. This affects only storage, never read results.
        """
        version = Version.latest(self.spark, self.folder)
        (base, patch), metadata = self._open(version), version.facts()
        ledger = self.spark.read.schema(_LEDGER_SCHEMA).parquet(version.path("ledger"))
        updates = _detect_changes(records, base, patch, ledger)
        updates = materialise(
            updates.repartition(shuffle_parallelism(self.spark), "id")
        )

        digest = F.col("text_digest")
        stored_digest = F.col("stored.text_digest")
        has_new_texts = digest.isNotNull() & ~digest.eqNullSafe(stored_digest)
        counts = updates.agg(
            F.count("*").alias("n_updated"),
            F.count_if(has_new_texts).alias("n_recomputed"),
            F.count_if(digest.isNull() & stored_digest.isNotNull()).alias("n_removed"),
        ).first()
        if not counts.n_updated:
            return counts.asDict()

        recomputed = features.with_text_features(
            updates.filter(has_new_texts).select(*PAIR_COLUMNS), stop_words
        )
        stored = apply_patch(base, patch)
        sources = [recomputed, patch.rows, base] if patch else [recomputed, base]
        ledger = ledger.join(updates, "id", "left_anti").union(
            updates.select(ledger.columns)
        )
        n_patched = metadata.get("n_patched", 0) + counts.n_updated
        can_broadcast = fits_broadcast(
            n_patched * _QUESTIONS_PER_UPDATE * BYTES_PER_NARROW_ROW
        )
        if can_broadcast and n_patched <= max_patch_share * base.count():
            metadata = {"base": version.name} | metadata | {"n_patched": n_patched}
            self._save_patch(
                _extend_patch(patch, stored, updates, sources), ledger, metadata
            )
        else:
            self._save(
                merge_updates(stored, updates, sources), ledger, metadata["n_buckets"]
            )
        return counts.asDict()

    def _open(self, version: Version) -> tuple[DataFrame, Patch | None]:
        """Load the base table from the last full write, and its patch if there is one."""
        base_name = version.facts().get("base", version.name)
        base = read_bucketed(self.spark, join_path(version.folder, base_name, "pairs"))
        if base_name == version.name:
            return base, None
        return base, Patch(
            *(self.spark.read.parquet(version.path(name)) for name in Patch._fields)
        )

    def _save_patch(self, patch: Patch, ledger: DataFrame, metadata: dict) -> None:
        version = Version.begin(self.spark, self.folder)
        patch.rows.hint("rebalance", "split").write.parquet(
            version.path("rows"), partitionBy="split"
        )
        patch.counts.write.parquet(version.path("counts"))
        ledger.write.parquet(version.path("ledger"))
        version.publish(metadata)

    def _save(self, df: DataFrame, ledger: DataFrame, n_buckets: int) -> None:
        version = Version.begin(self.spark, self.folder)
        split_df = with_stable_split(df.select(*_COLUMNS))
        write_bucketed(
            split_df, version.path("pairs"), n_buckets, partition_by=["split"]
        )
        ledger.write.parquet(version.path("ledger"))
        version.publish({"n_buckets": n_buckets})


def apply_patch(base: DataFrame, patch: Patch | None) -> DataFrame:
    """Merge the patch into the base table without a shuffle, preserving partition pruning on ``split``."""
    if not patch:
        return base
    unchanged = base.join(F.broadcast(patch.rows.select("id")), "id", "left_anti")
    df = unchanged.unionByName(
        patch.rows.filter(F.col("text_digest").isNotNull()), allowMissingColumns=True
    )
    for side in (1, 2):
        join_key = f"qid{side}"
        freq_col = f"freq_qid{side}"
        counts = patch.counts.filter(F.col("side") == join_key).select(
            F.col("qid").alias(join_key), "count"
        )
        joined = df.join(F.broadcast(counts), join_key, "left")
        df = joined.withColumn(freq_col, F.coalesce("count", freq_col)).drop("count")
    return features.with_derived_frequencies(df).select(base.columns)


def merge_updates(
    stored: DataFrame, updates: DataFrame, sources: Sequence[DataFrame]
) -> DataFrame:
    """Merge the updates, recompute frequencies and take text features from the first matching source."""
    unchanged = stored.select(*_NARROW_COLUMNS).join(updates, "id", "left_anti")
    current = materialise(
        unchanged.union(drop_null_texts(updates).select(*_NARROW_COLUMNS))
    )
    return _coalesce_text_features(
        features.with_frequency_features(current, features.side_counts(current)),
        sources,
    )


def _extend_patch(
    patch: Patch | None, stored: DataFrame, updates: DataFrame, sources: list[DataFrame]
) -> Patch:
    """Merge the updates into the patch, recounting only the affected questions."""

    def unpivot_qids(pairs: DataFrame) -> DataFrame:
        return pairs.unpivot([], ["qid1", "qid2"], "side", "qid")

    updated_ids = F.broadcast(updates.select("id"))
    join_keys = ["side", "qid"]
    affected_qids = F.broadcast(
        unpivot_qids(updates).union(unpivot_qids(updates.select("stored.*"))).distinct()
    )
    current = unpivot_qids(stored.join(updated_ids, "id", "left_anti")).union(
        unpivot_qids(drop_null_texts(updates))
    )
    counts = (
        current.join(affected_qids, join_keys, "left_semi").groupBy(join_keys).count()
    )
    rows = with_stable_split(
        _coalesce_text_features(updates.select(*_NARROW_COLUMNS), sources)
    )
    if not patch:
        return Patch(rows, counts)
    return Patch(
        rows.unionByName(patch.rows.join(updated_ids, "id", "left_anti")),
        counts.unionByName(patch.counts.join(affected_qids, join_keys, "left_anti")),
    )


def _coalesce_text_features(df: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    joined = df
    source_cols = [f"source{index}" for index in range(len(sources))]
    for name, source in zip(source_cols, sources, strict=True):
        # A sort-merge join preserves the stored bucketing regardless of table sizes.
        packed = source.select("id", F.struct(*_TEXT_DERIVED_COLUMNS).alias(name)).hint(
            "merge"
        )
        joined = joined.join(packed, "id", "left")
    return joined.withColumn("chosen", F.coalesce(*source_cols)).select(
        *df.columns, "chosen.*"
    )


def _detect_changes(
    records: DataFrame, base: DataFrame, patch: Patch | None, ledger: DataFrame
) -> DataFrame:
    """Return each id's latest record if newer than the ledger, with ``status``, ``stored`` and ``first`` content."""
    origin = F.struct(*PRECEDENCE)
    content = F.struct(*_CONTENT_COLUMNS)
    latest = newest(records, ["id"], PRECEDENCE).withColumn(
        "text_digest", _text_digest()
    )
    unapplied = latest.join(ledger, "id", "left").filter(
        F.col("origin").isNull() | (origin > F.col("origin"))
    )
    joined = unapplied.join(base.select("id", content.alias("stored")), "id", "left")
    if patch:
        patched = F.col("newer")
        stored = F.when(patched.isNull(), F.col("stored")).when(
            patched["text_digest"].isNotNull(), patched
        )
        joined = joined.join(
            patch.rows.select("id", content.alias("newer")), "id", "left"
        )
        joined = joined.withColumn("stored", stored)
    initial = F.when(F.col("origin").isNull(), F.col("stored")).otherwise(
        F.col("first")
    )
    status = (
        F.when(initial.isNull(), NEW)
        .when(initial.eqNullSafe(content), KEPT)
        .otherwise(CHANGED)
    )
    return joined.withColumns({"origin": origin, "first": initial, "status": status})


def _text_digest() -> Column:
    """Return a 128-bit hash of both raw texts, or null if either is null."""
    payload = F.concat(F.length("question1"), F.lit(":"), *TEXT_COLUMNS)
    return F.substring(F.unhex(F.sha2(payload, 256)), 1, 16)
