"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Labels and benchmark items are read from the data directory ``sf_dir``. Every stage preserves all
input columns, regardless of name, and returns an empty result for empty input. Texts are never
truncated, and null text is treated as empty.

Usage: ``spark-submit corpus_pipeline.py <data directory> <new output directory>``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyard.llm.decontamination import drop_contaminated, find_contaminated_passages
from tallyard.llm.jaccard import drop_near_duplicates
from tallyard.llm.reports import TOXICITY_TASK, plan_standard_mix, toxicity_model
from tallyard.llm.sharding import assign_shards, repartition_by_shard
from tallyard.llm.tables import load
from tallyard.llm.toxicity import drop_toxic
from tallyard.session import build_session
from tallyard.sources.scratch import create_scratch_folder, store, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is flagged by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_TASK.threshold)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each cluster of exact or near duplicates, and all rows without words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(
        docs, find_contaminated_passages(docs, load(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to three times) each source to reach its target share."""
    return plan_standard_mix(docs).documents()


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``shard_bytes`` columns, then repartition by shard."""
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages.

    Once a stage's output is written, its temporary tables and the previous output are deleted.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in upstream_stages:
        folder = create_scratch_folder(spark, name)
        with temporary_tables(spark):
            docs = store(stage(spark, docs, sf_dir), f"{folder.path}/documents")
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write each shard as a Parquet file in ``<output>/shard=<number>``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    sharded_df = run(build_session("corpus-pipeline"), args.data_dir)
    sharded_df.write.partitionBy("shard").parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
