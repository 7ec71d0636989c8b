import gzip
from pathlib import Path

import pytest

from quadrel.functions.genome import VARIANT_KEY, genome_order
from quadrel.jobs.association_study import run_association_study
from quadrel.jobs.imports import (
    import_phenotypes,
    import_vcf,
    import_vcf_info,
    import_vcf_sites,
    merge_vcf,
)
from quadrel.jobs.keyed_import import import_keyed_table
from quadrel.jobs.quality_control import run_quality_control
from quadrel.jobs.vcf_export import export_vcf
from quadrel.sources.matrix_store import read_matrix, read_published_matrix
from quadrel.sources.tables import read_table
from quadrel.storage import VersionedFolder
from quadrel.streaming.vcf_ingest import IncrementalMatrix
from tests.awkward_tables import make_edge_case_tables
from tests.brute_force import DenseMatrix, import_vcf_with_duckdb, least_squares
from tests.helpers import (
    assert_same_rows,
    make_numbered_lines,
    collect_sorted_rows,
    make_vcf_header,
    write_lines,
    write_tables,
)


def vcf(samples: str, *records: str) -> list[str]:
    return [
        *make_vcf_header(samples.split()),
        *(record.replace(" ", "\t") for record in records),
    ]


def read_published_table(spark, root, table: str):
    return spark.read.parquet(
        f"{VersionedFolder(spark, str(root)).current()}/{table}.parquet"
    )


FIRST_VCF = vcf(
    "a b",
    "1 10 rs1 A G 9.5 PASS MAX_AF=1;AF=0.25;MQ=6e1 GT:AD:DP:GQ 0/0:9,0:9:30 1|0:4,05:9:.",
    "1 20 . C T,G . q10;s50 AF=.,1e-2;AF=1,1 DP:GT:AD 7:2/1:0,3,4 n/a:./1",
    "1 30 . G A . . . GT 0/0 0/0",
    "1 0 . G A . . . GT 0/0 0/0",
    "1 40 . G A . . . GT 0/0",
)
SECOND_VCF = vcf("b a", "1 030 . G A x . . GT 1 0/2", "")


def test_entries_are_parsed_using_file_header_and_record_format(spark, tmp_path):
    write_lines(tmp_path / "in/1.vcf.bgz", FIRST_VCF)
    write_lines(tmp_path / "in/2.vcf", SECOND_VCF)
    write_lines(tmp_path / "in/2.vcf.tbi", ["not a VCF file"])
    matrix = import_vcf(spark, str(tmp_path / "in"), str(tmp_path / "matrix"))
    assert collect_sorted_rows(matrix.samples) == [("a",), ("b",)]
    assert collect_sorted_rows(
        matrix.entries.select("pos", "sample_id", "gt", "ad", "dp", "gq", "ad_text")
    ) == [
        (10, "a", [0, 0], [9, 0], 9, 30, None),
        (10, "b", [0, 1], [4, 5], 9, None, "4,05"),
        (20, "a", [1, 2], [0, 3, 4], 7, None, None),
        (20, "b", None, None, None, None, None),
        (30, "a", None, None, None, None, None),
        (30, "b", [1], None, None, None, None),
    ]
    rejected = read_published_table(spark, tmp_path / "matrix", "rejected").drop(
        "file_id"
    )
    assert collect_sorted_rows(rejected) == [
        (6, "bad_site", FIRST_VCF[5]),
        (7, "bad_width", FIRST_VCF[6]),
    ]
    alleles = import_vcf_sites(spark, str(tmp_path / "in"), str(tmp_path / "sites"))
    assert collect_sorted_rows(alleles.drop("contig", "ref_allele", "alt_alleles")) == [
        (10, 1, "G", "rs1", 9.5, "", 0.25, 60.0),
        (20, 1, "T", None, None, "q10;s50", None, None),
        (20, 2, "G", None, None, "q10;s50", 0.01, None),
        (30, 1, "A", None, None, None, None, None),
    ]


def test_second_import_overwrites_matrix(spark, tmp_path):
    root = str(tmp_path / "matrix")
    import_vcf(spark, write_lines(tmp_path / "1.vcf", FIRST_VCF), root)
    import_vcf(
        spark, write_lines(tmp_path / "2.vcf", vcf("c", "2 5 . A T . . . GT 0/1")), root
    )
    matrix = read_published_matrix(spark, root)
    assert (
        matrix.n_variants,
        collect_sorted_rows(matrix.samples),
        matrix.entries.count(),
    ) == (1, [("c",)], 1)


def test_import_rejects_directory_without_vcf_files(spark, tmp_path):
    write_lines(tmp_path / "in/notes.txt", ["not a VCF file"])
    with pytest.raises(FileNotFoundError, match="No file"):
        import_vcf(spark, str(tmp_path / "in"), str(tmp_path / "matrix"))


def test_out_of_order_streaming_ingest_matches_batch_import(spark, tmp_path):
    input_dir = tmp_path / "in"
    matrix_dir = str(tmp_path / "growing")
    input_files = {
        "2.vcf.bgz": SECOND_VCF,
        "1.vcf": FIRST_VCF,
        "3.vcf": vcf("a b", "1 10 . A G . . . GT ./. 1/1"),
    }
    for name, lines in input_files.items():
        write_lines(input_dir / name, lines)
        IncrementalMatrix(spark, matrix_dir, compact_every=2).ingest(str(input_dir))
    incremental_matrix = IncrementalMatrix(spark, matrix_dir)
    incremental_matrix.ingest(str(input_dir))
    streamed_matrix = incremental_matrix.read()
    batch_matrix = import_vcf(spark, str(input_dir), str(tmp_path / "whole"))
    for table in ("variants", "samples", "entries"):
        assert collect_sorted_rows(
            getattr(streamed_matrix, table)
        ) == collect_sorted_rows(getattr(batch_matrix, table))
    assert collect_sorted_rows(incremental_matrix.rejected()) == collect_sorted_rows(
        read_published_table(spark, tmp_path / "whole", "rejected")
    )


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "vcf_lines")
    root = str(tmp_path)
    merge_vcf(read_matrix(spark, awkward_dir), lines, root)
    merged_once = read_published_matrix(spark, root)
    report = merge_vcf(merged_once, lines, root)
    merged_twice = read_published_matrix(spark, root)
    assert report.filter("outcome = 'added' OR n_changed > 0").isEmpty()
    for table in ("variants", "samples", "entries"):
        assert collect_sorted_rows(getattr(merged_twice, table)) == collect_sorted_rows(
            getattr(merged_once, table)
        )


def test_merge_preserves_null_keys_and_duplicate_entries(spark, tmp_path):
    # These malformed rows are synthetic test data.
    replaced_key = ("1", 10, "A", "G")
    unchanged_key = ("1", 50, "A", "G")
    null_contig_key = (None, 10, "A", "G")
    entries = [
        (*key, sample, [0, 1], None, 3, 9)
        for key in (replaced_key, unchanged_key, null_contig_key)
        for sample in ("a", "a", None)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        cohort=[("a",)],
        variants=[
            (*key, None, None, None, None)
            for key in (replaced_key, unchanged_key, null_contig_key)
        ],
        genotypes=entries,
        vcf_lines=make_numbered_lines({1: [*FIRST_VCF, None], 2: SECOND_VCF}),
    )
    report = merge_vcf(
        read_matrix(spark, data_dir),
        read_table(spark, data_dir, "vcf_lines"),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(report) == [
        (*replaced_key, "replaced", 2, 2, 2),
        ("1", 20, "C", "T,G", "added", 1, None, None),
        ("1", 30, "G", "A", "added", 1, None, None),
        (*unchanged_key, "kept", 3, None, None),
        (*null_contig_key, "kept", 0, None, None),
    ]
    merged = read_published_matrix(spark, str(tmp_path / "out")).entries
    assert (
        collect_sorted_rows(merged.filter("gq = 9")) == collect_sorted_rows(entries[3:])
        and merged.count() == 12
    )


def test_vcf_merges_into_qc_filtered_matrix(spark, awkward_dir, tmp_path):
    cleaned, _ = run_quality_control(read_matrix(spark, awkward_dir), str(tmp_path))
    report = merge_vcf(
        cleaned, read_table(spark, awkward_dir, "vcf_lines"), str(tmp_path)
    )
    variants = read_published_matrix(spark, str(tmp_path)).variants.join(
        report.drop("n_called"), VARIANT_KEY
    )
    has_metrics_by_outcome = variants.selectExpr(
        "outcome", "n_called IS NOT NULL"
    ).distinct()
    assert collect_sorted_rows(has_metrics_by_outcome) == [
        ("added", False),
        ("kept", True),
        ("replaced", False),
    ]


def test_split_bgzf_import_matches_uncompressed_import(spark, tmp_path):
    lines = [
        line
        for file_id, _, line in make_edge_case_tables()["vcf_lines"]
        if file_id == 2
    ]
    plain_matrix = import_vcf(
        spark, write_lines(tmp_path / "a.vcf", lines), str(tmp_path / "plain")
    )
    split_matrix = import_vcf(
        spark,
        write_lines(tmp_path / "a.vcf.bgz", lines),
        str(tmp_path / "split"),
        split_bytes=700,
    )
    assert (tmp_path / "a.vcf.bgz").stat().st_size > 10 * 700
    assert collect_sorted_rows(
        split_matrix.variants.drop("file_id")
    ) == collect_sorted_rows(plain_matrix.variants.drop("file_id"))
    assert collect_sorted_rows(split_matrix.entries) == collect_sorted_rows(
        plain_matrix.entries
    )


def test_info_types_come_from_source_file_header(spark, tmp_path):
    info_headers = [
        '##INFO=<Description="no,Type=Float",ID=N,Type=String>',
        "##INFO=<ID=N,Number=1,Type=Integer>",
    ]
    write_lines(
        tmp_path / "in/1.vcf",
        info_headers + vcf("a", "1 1 . A G . . N=5;DB;;.;N=6;X=a=b,,-1e1;=3 GT 0"),
    )
    write_lines(
        tmp_path / "in/2.vcf", info_headers[1:] + vcf("a", "1 2 . A G . . N=5,. GT 0")
    )
    values = import_vcf_info(spark, str(tmp_path / "in"), str(tmp_path / "info"))
    assert collect_sorted_rows(values.drop("contig", "ref_allele", "alt_alleles")) == [
        (1, "DB", 0, None, None, None),
        (1, "N", 1, "String", "5", None),
        (1, "X", 1, None, "a=b", None),
        (1, "X", 2, None, None, None),
        (1, "X", 3, None, "-1e1", -10.0),
        (2, "N", 1, "Integer", "5", 5.0),
        (2, "N", 2, "Integer", None, None),
    ]


def test_export_is_sorted_and_round_trips(spark, tmp_path):
    tables = make_edge_case_tables()
    high_precision_variant = (
        "7",
        5,
        "A",
        "C,T",
        None,
        1 / 3,
        ["q10", "s50"],
        {"af": [1e-9, None], "mq": 59.25},
    )
    invalid_variants = [
        ("7", 6, "A", "C", "a\tb", None, None, None),
        ("7", 7, ".", "C", None, None, None, None),
    ]
    tables["variants"] += [high_precision_variant, *invalid_variants]
    matrix = read_matrix(spark, write_tables(tmp_path / "data", **tables))
    export_dir = export_vcf(matrix, str(tmp_path / "export"), n_files=3)
    imported = import_vcf(spark, export_dir, str(tmp_path / "again"))

    file_contents = [
        gzip.decompress(file.read_bytes()).decode()
        for file in sorted(Path(export_dir).glob("part*.vcf.gz"))
    ]
    assert len(file_contents) == 3 and all(
        text.startswith("##fileformat") and text.count("#CHROM") == 1
        for text in file_contents
    )
    sites = [
        line.split("\t")[:2]
        for text in file_contents
        for line in text.splitlines()
        if line[0] != "#"
    ]
    assert sites == [
        [row.contig, str(row.pos)]
        for row in imported.variants.orderBy(genome_order()).collect()
    ]
    assert high_precision_variant in collect_sorted_rows(
        imported.variants.select(matrix.variants.columns)
    )
    has_value = "gt IS NOT NULL OR ad IS NOT NULL OR dp IS NOT NULL OR gq IS NOT NULL"
    assert collect_sorted_rows(
        imported.entries.drop("ad_text").filter(has_value)
    ) == collect_sorted_rows(matrix.entries.filter(has_value))
    rejected = read_published_table(spark, tmp_path / "export", "rejected")
    assert collect_sorted_rows(rejected.select("pos", "reason")) == [
        (6, "separator_in_text"),
        (7, "bad_site"),
    ]


def export_and_read_records(spark, base_dir: Path, **tables: list[tuple]) -> list[str]:
    export_dir = Path(
        export_vcf(
            read_matrix(spark, write_tables(base_dir / "data", **tables)),
            str(base_dir / "export"),
        )
    )
    file_contents = [
        gzip.decompress(file.read_bytes()).decode()
        for file in sorted(export_dir.glob("part*.vcf.gz"))
    ]
    assert file_contents and all(
        text.startswith("##fileformat") for text in file_contents
    )
    return [
        line.replace("\t", " ")
        for text in file_contents
        for line in text.splitlines()
        if line[0] != "#"
    ]


def test_export_handles_null_keys_and_duplicate_rows(spark, tmp_path):
    # These malformed rows are synthetic test data.
    duplicate_key = ("1", 1, "A", "G")
    no_calls_key = ("1", 2, "A", "G")
    orphan_key = ("1", 3, "A", "G")
    null_contig_key = (None, 4, "A", "G")
    calls = [
        ("c", [1, 1]),
        ("a", None),
        ("c", [0, 1]),
        ("stranger", [0, 0]),
        (None, [0, 0]),
    ]
    assert export_and_read_records(
        spark,
        tmp_path,
        cohort=[("a",), ("b",), ("c",)],
        variants=[
            (*key, None, None, None, None)
            for key in (duplicate_key, duplicate_key, no_calls_key, null_contig_key)
        ],
        genotypes=[
            (*key, *call, None, 7, None)
            for key in (duplicate_key, orphan_key, null_contig_key)
            for call in calls
        ],
    ) == [
        *["1 1 . A G . . . GT:AD:DP:GQ ./.:.:7:. ./.:.:.:. 0/1:.:7:. 1/1:.:7:."] * 2,
        "1 2 . A G . . . GT:AD:DP:GQ ./.:.:.:. ./.:.:.:. ./.:.:.:.",
        "4 . A G . . . GT:AD:DP:GQ ./.:.:.:. ./.:.:.:. ./.:.:.:.",
    ]


def test_export_of_empty_matrix_writes_only_header(spark, tmp_path):
    assert export_and_read_records(spark, tmp_path) == []


def test_keyed_import_supports_composite_key(spark, tmp_path):
    lines = [
        "a.b|No|reason|x",
        "07|1|true|1",
        "07|1|true|1",
        "7|1|NA|2.5",
        "8|1|false|",
        "8|1|false|3",
        "9||true|4",
    ]
    path = write_lines(
        tmp_path / "table.tsv", [line.replace("|", "\t") for line in lines]
    )
    rows, rejected, description = import_keyed_table(
        spark, path, ["No", "a.b"], str(tmp_path / "out")
    )
    assert rows.columns == lines[0].split("|")
    assert collect_sorted_rows(rows) == [("07", 1, True, 1.0), ("7", 1, None, 2.5)]
    assert collect_sorted_rows(rejected.select("row.x", "reason")) == [
        ("3", "conflict"),
        ("4", "missing_key"),
        (None, "conflict"),
    ]
    assert collect_sorted_rows(description) == [
        ("No", 1, "int", 2, 2, 3),
        ("a.b", 2, "int", 2, 2, 3),
        ("reason", None, "boolean", 2, 1, 3),
        ("x", None, "double", 2, 2, 3),
    ]


@pytest.mark.parametrize("key", ["sample_id", "Sample"])
def test_phenotype_import_infers_types_deduplicates_and_reports_rejected_rows(
    spark, tmp_path, key
):
    rows = [
        "007| a |true|1",
        "007| a |true|1",
        "8|b|NA|999",
        "9|b|true|1",
        "9|b|true|NA",
        "NA|b|false|2",
        '10|""||NA',
    ]
    header = f"{key}|super_population|is_female|cups"
    path = write_lines(
        tmp_path / "registry.tsv", [line.replace("|", "\t") for line in [header, *rows]]
    )
    phenotypes, rejected = import_phenotypes(
        spark, path, str(tmp_path / "out"), key=key
    )
    assert [data_type for _, data_type in phenotypes.dtypes] == [
        "string",
        "string",
        "boolean",
        "int",
        "bigint",
    ]
    assert collect_sorted_rows(phenotypes) == [
        ("007", " a ", True, 1, 2),
        ("10", None, None, None, 1),
        ("8", "b", None, 999, 1),
    ]
    assert collect_sorted_rows(rejected.select("sample_id", "reason")) == [
        ("9", "conflict")
    ] * 2 + [(None, "missing_key")]


@pytest.mark.parametrize("name", ["", "absent"])
def test_association_study_rejects_missing_base_dir(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="base folder"):
        run_association_study(spark, name and str(tmp_path / name))


def test_association_study_end_to_end(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    base_dir = tmp_path / "base"
    for file_id in {row[0] for row in tables["vcf_lines"]}:
        lines = [
            line
            for source_file_id, _, line in tables["vcf_lines"]
            if source_file_id == file_id
        ]
        write_lines(base_dir / f"vcf/{file_id + 500}.vcf.bgz", lines)
    registry = [
        read_table(spark, awkward_dir, "phenotypes").columns,
        *tables["phenotypes"],
    ]
    quoted_rows = (
        ["NA" if x is None else '"' + str(x).replace('"', '""') + '"' for x in row]
        for row in registry
    )
    write_lines(
        base_dir / "phenotypes/registry.tsv", ["\t".join(row) for row in quoted_rows]
    )

    outputs = {
        name: read_published_table(spark, base_dir / "study", name)
        for name in run_association_study(spark, str(base_dir))
    }

    dense = DenseMatrix.read(
        import_vcf_with_duckdb(awkward_dir, tmp_path / "expected"), cleaned=True
    )
    assert len(dense.keys) > 50 and 30 < len(dense.samples) < len(tables["cohort"])
    scans = {
        "unadjusted": dense.scan(least_squares, dense.trait("caffeine_consumption")),
        "adjusted": dense.ancestry_adjusted_scan(),
    }
    for name, expected in scans.items():
        assert_same_rows(outputs[name].drop("sum_x", "y_transpose_x"), expected)
        tested_variants = [row[:4] for row in expected if row[-1] is not None]
        assert_same_rows(
            outputs[f"{name}_manhattan"].select(VARIANT_KEY), tested_variants
        )
        assert outputs[f"{name}_qq"].count() == len(tested_variants)
    assert_same_rows(
        outputs["eigenvalues"], list(enumerate(dense.components(10)[0], 1))
    )
    assert [
        (row.sample_id, len(row.scores)) for row in sorted(outputs["scores"].collect())
    ] == [(sample_id, 10) for sample_id in dense.sample_ids]
    report = outputs["report"].first()
    assert (report.n_samples_kept, report.n_variants_kept) == (
        len(dense.samples),
        len(dense.keys),
    )
    assert 0 < report.fraction_unbalanced < report.fraction_removed
