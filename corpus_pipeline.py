"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the full output of the previous stage and the data directory. Every stage but
the last preserves its input columns, regardless of their names. Empty input produces empty output.

    spark-submit corpus_pipeline.py --input data --output out
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontamination, jaccard_join, mixing, quality
from tarmac.llm.documents import materialize
from tarmac.llm.jobs import SOURCE_WEIGHTS, read_corpus_table, token_listing
from tarmac.session import build_session
from tarmac.storage import Folder, working_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact or near duplicates, including duplicate rows."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents without words are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Upsampled copies keep their id.

    A null source is treated as its own source. Documents without words are dropped.
    """
    plan = mixing.plan_mix(docs, SOURCE_WEIGHTS, mixing.MixSettings(exact=False))
    return mixing.apply_mix(docs, plan, with_shard=False)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and list the stored documents. Null text is encoded as just the end token."""
    return token_listing(docs, output_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage.

    Token files are written to ``output_dir``, which defaults to a scratch folder.
    """
    docs = read_corpus_table(spark, sf_dir)
    *selection_stages, (_, encode) = STAGES
    with working_folder(spark) as work_dir:
        for name, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir), work_dir / name)
        return materialize(encode(spark, docs, sf_dir, output_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the token store and its list of documents",
    )
    arguments = parser.parse_args()
    spark = build_session()
    (Folder(spark, arguments.output) / "token_listing").write(
        run(spark, arguments.input, arguments.output)
    )


if __name__ == "__main__":
    main()
