"""Jobs that run the corpus operators with production settings on a directory of tables.

The input tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Each job reads the
tables it needs in full. ``DOCUMENT_JOBS`` return one row per document, and ``RANKING_JOBS`` return
rankings.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.columns import in_fold
from chalkline.llm.decontamination import find_overlap
from chalkline.llm.divergence import audit_sources
from chalkline.llm.language import fit_language_model, identify_languages
from chalkline.llm.lexical_search import build_index, search
from chalkline.llm.licence_scan import find_licences
from chalkline.llm.mixing import assign_cyclic_weights, plan_mix
from chalkline.llm.quality import apply_rules, calibrate_rules, add_quality_metrics
from chalkline.llm.secret_scan import BASE_RULES, find_secrets
from chalkline.llm.sharding import SlotMap, balance_slots, shard_manifest
from chalkline.llm.simhash import find_near_duplicate_groups
from chalkline.llm.surrogates import Surrogates, replace_personal_data
from chalkline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from chalkline.llm.vector_search import quantise, top_k
from chalkline.operators.skew import repartition_for_parallelism
from chalkline.runtime import checkpoint, resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
# Holdout folds for model evaluation, as (remainder, divisor).
LANGUAGE_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (1, 3)
# Embeddings whose id is a multiple of QUERY_STRIDE are queries, each returning NEIGHBOURS results.
QUERY_STRIDE = 50
NEIGHBOURS = 5

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.chalkline.surrogateSecret"
_TRIAL_KEY = "public key for trial runs"

# A single-file table up to this size may be read as one split, so repartition it to use all cores.
_SMALL_FILE_BYTES = 128 << 20

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small single-file table for parallel processing."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) != 1:
        return docs
    file_sizes = docs.select(docs.metadataColumn("_metadata")["file_size"]).take(1)
    is_small = any(size <= _SMALL_FILE_BYTES for (size,) in file_sizes)
    return docs.repartition(spark.sparkContext.defaultParallelism) if is_small else docs


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity tagger on the labelled documents outside the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def slot_map(docs: DataFrame, output_dir: str | None = None) -> SlotMap:
    """Return the documents' balanced slot map, stored in ``slot_map`` under the output folder."""
    return balance_slots(
        docs, f"{resolve_output_folder(docs.sparkSession, output_dir)}/slot_map", SHARDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained outside the holdout fold."""
    docs = read_documents(spark, data_dir)
    is_holdout = in_fold(*LANGUAGE_HOLDOUT)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its personal data replaced by surrogates, along with their spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can recompute the surrogates",
            SURROGATE_KEY_SETTING,
        )
    surrogates = Surrogates((key or _TRIAL_KEY).encode())
    return replace_personal_data(
        read_documents(spark, data_dir), surrogates
    ).selectExpr(
        "doc_id", "text", "bigint(size(surrogates)) AS n_replaced", "surrogates"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    is_holdout = in_fold(*TOXICITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", is_holdout, "score", "predicted", "spans")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of generic ones."""

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by bytes. ``slot`` is the position within the shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return shard_manifest(docs, slot_map(docs, output_dir)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and return the spans to remove."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_overlap(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "spans",
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document, most restrictive first."""
    findings = find_licences(read_documents(spark, data_dir))
    return findings.select("doc_id", "licence", "family", "dice", "licences")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "component_id",
        "component_size",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality rules calibrated for its language."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics = checkpoint(add_quality_metrics(docs).drop("text"))
    thresholds = calibrate_rules(metrics, read_corpus_table(spark, data_dir, "labels"))
    return apply_rules(metrics, thresholds).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language, and its overused terms."""
    return audit_sources(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(f"vec_id % {QUERY_STRIDE} = 0")
    return top_k(queries, repartition_for_parallelism(vectors, "vec_id"), NEIGHBOURS)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best, by BM25."""
    index = build_index(read_documents(spark, data_dir))
    return search(index, read_corpus_table(spark, data_dir, "benchmark"))


DOCUMENT_JOBS = (
    source_mix,
    document_languages,
    pseudonymised_documents,
    toxicity_scores,
    secret_findings,
    shard_assignments,
    benchmark_overlap,
    licence_findings,
    near_duplicates,
    quality_verdicts,
)
RANKING_JOBS = (source_divergence, nearest_embeddings, benchmark_matches)
JOBS = DOCUMENT_JOBS + RANKING_JOBS
