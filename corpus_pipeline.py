"""Build packed training sequences from raw documents: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return a
subset of their input rows and pass every column through unchanged, regardless of its name. Every stage accepts nulls
in any column, long texts and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quadrel.llm import queries
from quadrel.llm.decontamination import drop_contaminated
from quadrel.llm.documents import configure_arrow_batch_size
from quadrel.llm.exact_dedup import drop_exact_duplicates
from quadrel.llm.language_id import fit_language_model, filter_by_language
from quadrel.llm.simhash import drop_near_duplicates
from quadrel.llm.tables import read_documents, read_table
from quadrel.scaling import SMALL_ROW_GROUPS, save, stage
from quadrel.session import build_session
from quadrel.storage import VersionedFolder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the rows labelled with `lang`, and keep the texts in a recognised language.

    Null texts, empty texts and texts without letters are dropped. A null `lang` or a duplicate does not exclude a row.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    configure_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash connected component. Texts without words form one component."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.NEAR_DUPLICATE_CONFIG
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a `benchmark` passage. Texts without words and uncontaminated duplicates are kept."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WORDS
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed chunks and token ids, including duplicates. Null or empty text yields only EOS."""
    configure_arrow_batch_size(spark)
    return queries.pack_training_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared folder and reading it back."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def build_corpus(
    spark: SparkSession, sf_dir: str, output: str, resume: bool = False
) -> dict[str, str]:
    """Like `run`, but publish each stage's result under `output/<stage>`. Returns each stage's Parquet folder.

    With `resume`, the latest build continues after its last completed stage; its input must not have changed since.
    """
    stage_outputs = [VersionedFolder(spark, f"{output}/{name}") for name, _ in STAGES]
    # All stages of a build share a version number, so stale output from an older build never counts as completed.
    latest_version = max(stage_outputs[0].versions(), default=0)
    build_version = latest_version if resume and latest_version else latest_version + 1
    docs, folders = read_documents(spark, sf_dir), {}
    for (name, stage_fn), stage_output in zip(STAGES, stage_outputs):
        if build_version not in stage_output.versions():
            with stage_output.publish(build_version) as folder:
                save(stage_fn(spark, docs, sf_dir), folder, **SMALL_ROW_GROUPS)
        folders[name] = stage_output.versions()[build_version]
        docs = spark.read.parquet(folders[name])
    return folders


def main() -> None:
    """Build packed training sequences from a folder's documents, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores; leave out under spark-submit",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on with an interrupted build of the same input",
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that gets a subfolder for each stage")
    args = parser.parse_args()
    spark = build_session(args.cores)
    for name, folder in build_corpus(
        spark, args.data_dir, args.output, args.resume
    ).items():
        print(f"{name}\t{spark.read.parquet(folder).count()}\t{folder}")


if __name__ == "__main__":
    main()
