"""Turn raw documents into training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last return only the columns of ``documents``. Nulls in any column, empty and
very long texts, duplicate rows and empty tables are handled as documented by each operator.

This file belongs to the package ``pairwright.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright import __version__
from pairwright.llm.jaccard_join import drop_near_duplicates
from pairwright.llm.jobs import train_quality_model
from pairwright.llm.length_buckets import decompose_documents
from pairwright.llm.mixing import mix_sources
from pairwright.llm.quality import filter_by_quality
from pairwright.llm.secret_scan import redact_secrets
from pairwright.llm.tables import read_table
from pairwright.llm.tokens import Vocabulary
from pairwright.operators.partitioning import repartition_small_scan
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.storage import releasing_staged
from pairwright.sources.versions import Version

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all rows if there are no labels."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(
        repartition_small_scan(docs.select(*DOCUMENT_COLUMNS)), model
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (word 5-gram Jaccard >= 0.8), keeping the smallest id per connected component."""
    return drop_near_duplicates(
        repartition_small_scan(docs.select(*DOCUMENT_COLUMNS)), n_words=5, threshold=0.8
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight each source by the square root of its size, and shuffle. Upsampled rows keep their ``doc_id``."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), temperature=2.0).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token id sequences with power-of-two lengths of at most 1,024."""
    return decompose_documents(
        repartition_small_scan(docs.select("doc_id", "text"), has_key=False),
        Vocabulary.load(),
    )


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_copies),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the training sequences.

    Each stage's output is checkpointed as Parquet in a new version of its subdirectory under ``output_dir``
    or the shared scratch directory, then read back by the next stage. Losing an executor therefore only
    recomputes part of one stage. A stage's intermediate tables are released once its output is written.
    Rerunning into the same directory skips stages that already completed on the same input files.
    """
    output = OutputFolder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = [
        _hash_file_metadata(docs),
        _hash_file_metadata(read_table(spark, sf_dir, "labels")),
    ]
    for name, apply_stage in STAGES:
        metadata = {
            "input": input_fingerprint,
            "stage": apply_stage.__name__,
            "library": __version__,
        }
        checkpoints = [
            v
            for v in Version.published(spark, output.path(name))
            if v.facts() == metadata
        ]
        version = (
            checkpoints[-1] if checkpoints else Version.begin(spark, output.path(name))
        )
        if not checkpoints:
            with releasing_staged(spark):
                apply_stage(spark, docs, sf_dir).write.parquet(
                    version.path("rows"), compression="zstd"
                )
            version.publish(metadata)
        docs = spark.read.parquet(version.path("rows"))
        input_fingerprint = version.name
    return docs


def _hash_file_metadata(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading any data columns."""
    metadata_cols = (
        F.col("_metadata")[name]
        for name in ("file_path", "file_size", "file_modification_time")
    )
    return (
        df.select(F.xxhash64(*metadata_cols).alias("file"))
        .distinct()
        .agg(F.bit_xor("file"))
        .first()[0]
    )
