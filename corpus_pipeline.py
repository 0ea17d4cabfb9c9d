"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return input rows unmodified, including extra columns, and empty input produces empty
output. Null text is treated as empty, and a null id or source as a regular value. Stages never
truncate text, regardless of its length, and they treat each duplicate row as a separate
document.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chalkline.llm import jobs
from chalkline.llm.decontamination import drop_contaminated
from chalkline.llm.mixing import assign_cyclic_weights, mix_sources
from chalkline.llm.sharding import repartition_by_shard, write_shard_folders
from chalkline.llm.simhash import drop_near_duplicates
from chalkline.llm.toxicity import drop_toxic
from chalkline.runtime import resolve_output_folder
from chalkline.sources.folders import VersionedFolder, make_run_label
from chalkline.sources.tables import compute_files_checksum

_INPUT_TABLES = ("documents", "labels", "benchmark")

_log = logging.getLogger(__name__)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``.

    Empty texts are kept, long ones are dropped only for toxic spans, and duplicates share a result.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Empty texts form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words.

    Empty texts are kept, as are long texts with only a short overlap. Duplicate rows are all kept
    or all dropped.
    """
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts match the source weights.

    Empty texts are included once per full epoch of their source. Long texts are never split,
    and duplicate rows are counted separately.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add or replace the ``shard`` and ``virtual_slot`` columns and order the rows.

    All rows are kept, and duplicates are spread out within their shard. The slot map is persisted
    in the output folder so that later runs update it instead of rebuilding it.
    """
    return repartition_by_shard(docs, jobs.slot_map(docs, output_dir))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None, run_id: str = "run"
) -> DataFrame:
    """Apply the stages to ``documents``, publishing each result as Parquet for the next to read.

    Results are labelled with ``run_id`` and a checksum of the input files. A rerun with the same
    output folder resumes from the first incomplete stage. Changed inputs or a new ``run_id``
    rebuild everything except the slot map. The final output has one folder per shard.
    """
    root = resolve_output_folder(spark, output_dir)
    checksums = (
        compute_files_checksum(spark, f"{sf_dir}/{table}.parquet")
        for table in _INPUT_TABLES
    )
    label = make_run_label(run_id, *checksums)
    docs = jobs.read_documents(spark, sf_dir)
    is_finished = True
    for name, stage in STAGES:
        folder = VersionedFolder(spark, f"{root}/{name}")
        is_finished = is_finished and folder.is_at(label)
        if not is_finished:
            _log.info("%s: %s", label, name)
            with folder.publish(label) as staging:
                if stage is shard:
                    write_shard_folders(shard(spark, docs, sf_dir, root), staging)
                else:
                    stage(spark, docs, sf_dir).write.parquet(staging)
        docs = spark.read.parquet(folder.current())
    return docs
