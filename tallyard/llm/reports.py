"""Reports that run each corpus operator on a directory of standard tables, a row per input row."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    expr,
    get,
    isnotnull,
    lit,
    octet_length,
    printf,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tallyard.functions.text import WHITESPACE
from tallyard.llm.decontamination import find_contaminated_passages
from tallyard.llm.embeddings import link_embeddings
from tallyard.llm.infilling import fill_in_middle, restored
from tallyard.llm.jaccard import jaccard_join
from tallyard.llm.license_templates import MENTION_TEMPLATES
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.lines import apply_bitmaps, compute_keep_bitmaps
from tallyard.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from tallyard.llm.periodic import find_runs
from tallyard.llm.quality import fit_quality
from tallyard.llm.secret_scan import PATTERNS, scan_secrets
from tallyard.llm.sharding import write_shards
from tallyard.llm.tables import load, row_key, text_or_empty
from tallyard.llm.toxicity import ToxicityModel, fit_toxicity
from tallyard.llm.warc import (
    pages_to_chunks,
    read_chunks,
    build_record_index,
    write_archives,
)
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = 5, 2, 1


@dataclass(frozen=True)
class ClassificationTask:
    """The target column in ``labels``, the held-out fold, and the decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a document is in the held-out fold."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the documents in the training folds."""
        labels = load(spark, data_dir, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", col(self.label).alias("label"))

    def predictions(self, docs: DataFrame, score: Column) -> DataFrame:
        """Return each document's score, predicted class and held-out flag."""
        scored = docs.select(
            "doc_id", self.is_held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )


TOXICITY_TASK = ClassificationTask("toxic", folds=4, held_out_fold=2, threshold=0.3)
QUALITY_TASK = ClassificationTask("quality", folds=3, held_out_fold=1, threshold=0.5)


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)).cast("array<string>"), ",")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes.

    The base columns cover plain mentions of four license families: the mention count, the starting
    word positions of the first and last mention, and their labels. ``labels`` also covers versioned
    notices and full license texts. ``score`` is the completeness of the longest match, or 0 if
    there are no matches.
    """
    mention_names = [template.name for template in MENTION_TEMPLATES]
    scanned = scan_licenses(load(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(mention_names)
    )
    length_and_completeness = transform(
        "matches",
        lambda match: array(match["end"] - match["start"], match["completeness"]),
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _concat_distinct(col("base.label")).alias("base_labels"),
        _concat_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max(length_and_completeness)[1], lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    docs = load(spark, data_dir, "documents")
    return apply_bitmaps(docs, compute_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to scratch storage and return each document's shard."""
    sharded = write_shards(
        load(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return sharded.select("doc_id", "shard", n_bytes, "shard_bytes")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's suspected secrets as ``kind:start:end``, without their values.

    The counts and ``base_sha256`` cover known patterns; ``spans`` also includes high-entropy spans.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix and its source's target."""
    return plan_standard_mix(load(spark, data_dir, "documents")).amounts()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(load(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings with cosine similarity of at least 0.98."""
    return link_embeddings(load(spark, data_dir, "embeddings"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model to the labelled documents that are not held out."""
    docs = load(spark, data_dir, "documents")
    return fit_toxicity(docs, TOXICITY_TASK.training_labels(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    score = toxicity_model(spark, data_dir).score(col("text"))
    return TOXICITY_TASK.predictions(load(spark, data_dir, "documents"), score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    docs = load(spark, data_dir, "documents")
    model = fit_quality(docs, QUALITY_TASK.training_labels(spark, data_dir))
    return QUALITY_TASK.predictions(docs, model.score(col("text")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    docs = load(spark, data_dir, "documents")
    passages = find_contaminated_passages(docs, load(spark, data_dir, "benchmark"))
    matches = passages.groupBy("row_key").agg(
        _concat_distinct(collect_set("item_id")).alias("items"),
        F.max("similarity").alias("similarity"),
    )
    return lookup_join(
        docs.select("doc_id", row_key()), matches, ["row_key"], "left"
    ).select(
        "doc_id",
        isnotnull("similarity").alias("contaminated"),
        zeroifnull("similarity").alias("similarity"),
        coalesce("items", lit("")).alias("items"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files to scratch storage and read every record back."""
    path = new_scratch_path(spark, "archives")
    write_archives(
        pages_to_chunks(load(spark, data_dir, "pages"), datetime.now(UTC)), path
    )
    return build_record_index(read_chunks(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count and its longest run, taking the first on ties.

    ``runs_sha256`` hashes one line per run. ``collapsed_sha256`` hashes the remaining words, joined
    by single spaces.
    """
    fields = "start", "length", "period"
    longest_pos = array_position("runs.length", array_max("runs.length")).cast("int")
    line_format = lit("%s,%s,%s\n")
    lines = transform(
        "runs", lambda run: printf(line_format, *[run[name] for name in fields])
    )
    trimmed = btrim("collapsed", lit(WHITESPACE))
    return find_runs(docs).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        *[get("runs", longest_pos - 1)[name].alias(name) for name in fields],
        expr("1000 * length div period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(regexp_replace(trimmed, r"\s(?:\s+|(?<! ))", " "), 256).alias(
            "collapsed_sha256"
        ),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of output and restored text."""
    return fill_in_middle(load(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restored(col("text"), col("form")), 256).alias("restored_sha256"),
    )
