"""Command-line interface: `python -m quadrel COMMAND ...`."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.jobs.association_study import StudyDesign, run_association_study
from quadrel.jobs.flights import ATLANTA_TO_WASHINGTON, compare_delete_modes
from quadrel.jobs.imports import import_phenotypes, import_vcf
from quadrel.jobs.keyed_import import import_keyed_table
from quadrel.jobs.vcf_export import export_vcf
from quadrel.operators.person_model import PersonModel
from quadrel.operators.recognisers import build_name_list_recogniser
from quadrel.plans import (
    ancestry,
    association,
    branches,
    deliveries,
    exploration,
    feed,
    feed_streams,
    flights,
    quality,
)
from quadrel.scaling import save
from quadrel.session import build_session
from quadrel.sources.matrix_store import read_published_matrix
from quadrel.streaming.flow_ledger import update_ledger
from quadrel.streaming.mention_flow import MentionFlow
from quadrel.streaming.vcf_ingest import IncrementalMatrix

_LEDGER_TIMEOUT_SECONDS = 60
_QUERY_MODULES = (
    exploration,
    quality,
    association,
    ancestry,
    deliveries,
    feed,
    feed_streams,
    flights,
    branches,
)


def _has_query_signature(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    if _has_query_signature(function)
}


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a data folder."""
    result = QUERIES[args.name](spark, args.data_dir)
    return save(result, args.output) if args.output else result


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the association study on the vcf and phenotypes subfolders of a base folder."""
    design = StudyDesign(args.trait, args.covariates, sample_key=args.key)
    tables = run_association_study(spark, args.base_folder, design)
    return tables["adjusted"].orderBy(F.asc_nulls_last("p_value"))


def _import_vcf(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import VCF files as a genotype matrix."""
    if not args.incremental:
        return import_vcf(spark, args.vcf_path, args.output).variants
    matrix = IncrementalMatrix(spark, args.output)
    matrix.ingest(args.vcf_path)
    return matrix.read().variants


def _import_phenotypes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import a phenotype TSV as a table keyed by sample."""
    return import_phenotypes(spark, args.tsv_path, args.output, key=args.key).keyed


def _import_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import a TSV table with a single-column or composite key, and summarise its columns."""
    return import_keyed_table(spark, args.tsv_path, args.key, args.output).description


def _export_vcf(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a stored matrix as compressed VCF files."""
    folder = export_vcf(read_published_matrix(spark, args.matrix), args.output)
    return spark.read.load(folder, "binaryFile").select("path", "length")


def _mentions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count player mentions in a folder of JSON posts."""
    if args.model:
        recogniser = PersonModel.load(spark, args.model).first_person
    else:
        recogniser = build_name_list_recogniser(spark.read.text(args.names))
    time_col = F.col("received_at") if args.recorded else None
    flow = MentionFlow(
        spark,
        args.feed_folder,
        args.roster_file,
        recogniser,
        args.output,
        time_col,
        args.recorded,
    )
    tables = flow.run()
    update_ledger(tables, f"{args.output}/ledger")
    if args.every:
        with flow.running(args.every) as active_flow:
            while True:
                time.sleep(_LEDGER_TIMEOUT_SECONDS)
                active_flow.check()
                active_flow.drain()
                update_ledger(active_flow.tables, f"{args.output}/ledger")
    return tables.counts.read().orderBy(F.desc("window_start"), F.desc("mentions"))


def _compare_deletes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load flight CSV files into a copy-on-write and a merge-on-read table, and run the same delete on both."""
    identifiers = (args.namespace, args.rewrite_table, args.mark_table)
    routes = compare_delete_modes(
        spark, args.csv_path, args.location, *identifiers, args.where
    )
    return routes.orderBy(F.expr("rows_after - rows_before"), "origin", "destination")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrel")
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument)
        return command

    subparsers.add_parser("list", help="List the ready-made queries.")

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="also write the whole result to this new Parquet folder"
    )

    study = add_command("study", _study, "base_folder")
    study.add_argument("--trait", default=StudyDesign.trait)
    study.add_argument("--covariates", nargs="*", default=StudyDesign.covariates)

    vcf = add_command("import-vcf", _import_vcf, "vcf_path", "output")
    vcf.add_argument(
        "--incremental",
        action="store_true",
        help="add only new files instead of replacing the matrix",
    )

    add_command("export-vcf", _export_vcf, "matrix", "output")

    for command in (
        study,
        add_command("import-phenotypes", _import_phenotypes, "tsv_path", "output"),
    ):
        command.add_argument(
            "--key",
            default=StudyDesign.sample_key,
            help="the registry's column of sample ids",
        )

    add_command("import-table", _import_table, "tsv_path", "output").add_argument(
        "key", nargs="+"
    )

    mentions = add_command(
        "mentions", _mentions, "feed_folder", "roster_file", "output"
    )
    recogniser_group = mentions.add_mutually_exclusive_group(required=True)
    recogniser_group.add_argument(
        "--names", help="a text file with one person's name per line"
    )
    recogniser_group.add_argument("--model", help="the folder of a saved person model")
    mentions.add_argument(
        "--recorded",
        action="store_true",
        help="replay a recorded feed on its own clock",
    )
    mentions.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, looking for files this often",
    )

    deletes = add_command(
        "compare-deletes",
        _compare_deletes,
        "csv_path",
        "location",
        "namespace",
        "rewrite_table",
        "mark_table",
    )
    deletes.add_argument(
        "--where",
        default=ATLANTA_TO_WASHINGTON,
        help="the rows to delete, as a SQL condition",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quadrel").setLevel(logging.INFO)
    try:
        args.run(build_session(args.cores), args).show()
    except (AnalysisException, FileNotFoundError) as error:
        raise SystemExit(f"quadrel: {str(error).splitlines()[0]}") from error
