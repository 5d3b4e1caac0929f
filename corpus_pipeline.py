"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
return documents with the same columns as their input, regardless of column names. No stage
truncates text, and every stage returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from earshot.cluster.sizes import repartition_small_input
from earshot.cluster.storage import ScratchScope
from earshot.llm import queries
from earshot.llm.mixing import apply_mix, plan_mix
from earshot.llm.near_duplicates import drop_near_duplicates
from earshot.llm.packing import assemble_sequences
from earshot.llm.quality_rules import fit_references, filter_by_quality_rules
from earshot.llm.rule_ensemble import filter_by_quality_score
from earshot.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language.

    Null and empty texts are dropped. Documents with a null language get character-level checks
    only, and duplicate rows are kept or dropped together.
    """
    docs = repartition_small_input(docs)
    return filter_by_quality_rules(docs, fit_references(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality model scores below the threshold.

    The model is trained on the raw documents in `sf_dir`, because the filtered ones contain too
    few low-quality examples. Scores equal to the threshold pass, and null text is scored as empty.
    """
    model = queries.quality_model(spark, sf_dir)
    return filter_by_quality_score(docs, model, queries.MIN_QUALITY_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% overlap of 5-word shingles.

    A single row with the lowest id is kept. Documents with a null id or no words are not
    clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, then shuffle the documents.

    Null counts as a separate source, documents with no words are dropped, and upsampled copies
    keep their original id.
    """
    return apply_mix(docs, plan_mix(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and pack the chunks into 2,048-token sequences.

    Each duplicate row is packed separately, and null text yields only the end-of-text token.
    """
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with ScratchScope() as scope:
            docs = scope.keep(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args(argv)
    assemble_sequences(run(build_session(), options.data)).write.parquet(options.output)


if __name__ == "__main__":
    main()
