"""Parse Variant Call Format files (Danecek 2011) from numbered lines using column expressions.

A record is valid (status `sound`) if it has as many fields as its file's `#CHROM` line, POS is a positive integer of
up to 18 digits, and CHROM, REF and ALT are present. A variant's *current* record is its last valid one, ordered by
file and then line number.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.functions.genome import VARIANT_KEY
from quadrel.functions.text import matches, read_decimal, parse_integer
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.scaling import (
    broadcast_if_small,
    broadcast_measured,
    fits_broadcast,
    materialize,
    rebalance_scan,
)

VCF_FILE_GLOB = "*.{vcf,gz,bgz}"
LINE_KEY = ["file_id", "line_no"]

# CHROM, POS, ID, REF, ALT, QUAL, FILTER, INFO and FORMAT precede the sample columns.
_N_FIXED_FIELDS = 9
_COUNT_PATTERN = "[0-9]{1,9}"
_UNPADDED_COUNT_PATTERN = f"(?!0[0-9]){_COUNT_PATTERN}"
_BYTES_PER_ROW = 48
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]|\\.)*+"'


class VcfDelivery:
    """A set of VCF files, each with its own header and sample order.

    A single pass projects each line to its site fields, which are used for validation and deduplication. Only the
    entries need to reread the full lines, and for a large delivery these are exploded in their input partitions.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        self._headers = materialize(
            lines.filter("startswith(raw_line, '#CHROM')")
            .groupBy("file_id")
            .agg(F.expr("split(min_by(raw_line, line_no), '\\t') AS names"))
            .selectExpr(
                "file_id",
                "monotonically_increasing_id() AS file_no",
                "size(names) AS width",
                f"slice(names, {_N_FIXED_FIELDS + 1}, size(names)) AS sample_ids",
            )
        )
        self._n_files, self._file_bytes, self._header_bytes = self._headers.selectExpr(
            "count(*)",
            f"coalesce(max(octet_length(string(file_id))), 0) + {_BYTES_PER_ROW}",
            "coalesce(max(octet_length(array_join(sample_ids, '')) + 16 * width), 0)",
        ).first()
        header_widths = broadcast_if_small(
            self._headers.drop("sample_ids"), self._n_files, self._file_bytes
        )
        self._sites = materialize(
            _classify(lines.join(header_widths, "file_id", "left"))
        )

    @cached_property
    def _current(self) -> DataFrame:
        record = F.struct(*LINE_KEY, "rsid", "qual", "filters", "info")
        latest = (
            self._sites.filter("status = 'sound'")
            .groupBy(VARIANT_KEY)
            .agg(F.max(record).alias("record"))
        )
        return latest.select(*VARIANT_KEY, "record.*")

    def rejected(self) -> DataFrame:
        """Return the raw invalid records with their file, line number and rejection `reason`."""
        return self._sites.filter("raw_line IS NOT NULL").selectExpr(
            *LINE_KEY, "status AS reason", "raw_line"
        )

    def line_counts(self) -> DataFrame:
        """Count each file's lines by status."""
        statuses = ("empty", "header", "bad_width", "bad_site")
        return (
            self._sites.select("file_id", "status")
            .unionByName(self._current.selectExpr("file_id", "'current' AS status"))
            .groupBy("file_id")
            .agg(
                F.expr("count_if(status != 'current') AS n_lines"),
                *(
                    F.expr(f"count_if(status = '{status}') AS n_{status}")
                    for status in statuses
                ),
                F.expr(
                    "count_if(status = 'sound') - count_if(status = 'current') AS n_superseded"
                ),
                F.expr("count_if(status = 'current') AS n_current"),
            )
        )

    def variants(self) -> DataFrame:
        """Return the typed site fields of each current record, with its source file and line number."""
        return self._current.select(
            *VARIANT_KEY,
            F.expr("nullif(rsid, '.') AS rsid"),
            read_decimal(F.col("qual")).alias("qual"),
            F.expr(
                "if(filters = 'PASS', array(), split(nullif(filters, '.'), ';')) AS filters"
            ),
            F.struct(
                F.transform(
                    F.split(_extract_info_value("AF"), ","), read_decimal
                ).alias("af"),
                read_decimal(_extract_info_value("MQ")).alias("mq"),
            ).alias("info"),
            *LINE_KEY,
        )

    def info_values(self) -> DataFrame:
        """Return one row per current record, `info_key` and comma-separated value, with a 1-based `value_no`.

        A flag yields one row with `value_no` 0. Only the first occurrence of a duplicate key is kept. `declared_type`
        comes from the header of the record's own file, and `value_number` is parsed unless that type is non-numeric.
        """
        attributes = F.regexp_replace("raw_line", _QUOTED_STRING_PATTERN, "")
        key, declared_type = (
            F.regexp_extract(attributes, f"[<,]{name}=([^,>]*)", 1)
            for name in ("ID", "Type")
        )
        declared_types = materialize(
            self._lines.filter("startswith(raw_line, '##INFO=')")
            .groupBy("file_id", key.alias("info_key"))
            .agg(
                F.nullif(F.min_by(declared_type, "line_no"), F.lit("")).alias(
                    "declared_type"
                )
            )
        )
        info_items = (
            self._current.selectExpr("*", "split(info, ';') AS items")
            .selectExpr(
                "*", "transform(items, item -> substring_index(item, '=', 1)) AS keys"
            )
            .selectExpr("*", "posexplode(items) AS (index, item)")
            .selectExpr("*", "keys[index] AS info_key")
            .filter(
                "info_key NOT IN ('', '.') AND array_position(keys, info_key) = index + 1"
            )
        )
        values_sql = "if(item = info_key, NULL, split(substring(item, length(info_key) + 2), ','))"
        is_numeric = F.expr("nvl(declared_type, 'Float') IN ('Integer', 'Float')")
        return (
            info_items.join(
                broadcast_measured(declared_types), ["file_id", "info_key"], "left"
            )
            .selectExpr("*", f"posexplode_outer({values_sql}) AS (place, value)")
            .select(
                *VARIANT_KEY,
                "info_key",
                F.expr("nvl(place + 1, 0) AS value_no"),
                "declared_type",
                F.expr("nullif(nullif(value, ''), '.') AS value_text"),
                F.when(is_numeric, read_decimal(F.col("value"))).alias("value_number"),
            )
        )

    def samples(self) -> DataFrame:
        return self._headers.selectExpr("explode(sample_ids) AS sample_id").distinct()

    def entries(self, by_variant: bool = False) -> DataFrame:
        """Return one row per current record and sample. `ad_text` preserves the raw AD if it has leading zeros.

        With `by_variant`, the result is partitioned like a published matrix. Records are shuffled before they are
        exploded, because a line and its sample IDs are much smaller than the resulting entries.
        """
        records = self._lines.filter("raw_line != '' AND NOT startswith(raw_line, '#')")
        file_numbers = broadcast_if_small(
            self._headers.select("file_id", "file_no"), self._n_files, self._file_bytes
        )

        def select_current(df: DataFrame) -> DataFrame:
            return _with_variant_key(
                self._with_sample_ids(
                    self._only_current(df.join(file_numbers, "file_id"))
                )
            )

        # Drop superseded records before shuffling by variant, so a heavily duplicated variant cannot cause skew.
        return _explode_sample_fields(
            rebalance_scan(select_current(records), by=VARIANT_KEY)
            if by_variant
            else select_current(rebalance_scan(records))
        )

    def matrix(self, by_variant: bool = False) -> GenotypeMatrix:
        return GenotypeMatrix(self.variants(), self.samples(), self.entries(by_variant))

    def _only_current(self, records: DataFrame) -> DataFrame:
        """Filter out invalid and superseded records.

        The large raw lines are joined against the excluded records, which are usually few and are encoded as one
        bitmask per 64 lines. If the masks are too large to broadcast, only files with excluded records are shuffled.
        """
        join_keys = ["file_no", "word"]
        line_bit_sql = "shiftleft(1L, int(line_no & 63))"
        record_keys = self._sites.filter("status NOT IN ('empty', 'header')").select(
            *LINE_KEY, "file_no"
        )
        skipped = record_keys.join(self._current, LINE_KEY, "left_anti").withColumn(
            "word", F.shiftright("line_no", 6)
        )
        masks = materialize(
            skipped.groupBy(join_keys).agg(F.expr(f"bit_or({line_bit_sql}) AS skipped"))
        )

        def drop_skipped(df: DataFrame, skip_masks: DataFrame) -> DataFrame:
            joined = df.withColumn("word", F.shiftright("line_no", 6)).join(
                skip_masks, join_keys, "left"
            )
            return joined.filter(f"(nvl(skipped, 0L) & {line_bit_sql}) = 0").select(
                records.columns
            )

        if fits_broadcast(masks.count(), _BYTES_PER_ROW):
            return drop_skipped(records, F.broadcast(masks))
        affected_files = broadcast_if_small(
            masks.select("file_no").distinct(), self._n_files
        )
        unaffected_records = records.join(affected_files, "file_no", "left_anti")
        return unaffected_records.unionByName(
            drop_skipped(records.join(affected_files, "file_no", "left_semi"), masks)
        )

    def _with_sample_ids(self, records: DataFrame) -> DataFrame:
        """Join records to their file's `sample_ids`, deduplicating the headers first if too large to broadcast."""
        if fits_broadcast(self._n_files, self._file_bytes + self._header_bytes):
            return records.join(F.broadcast(self._headers), "file_id")
        headers = self._headers.selectExpr(
            "*", "sha2(array_join(sample_ids, '\\t'), 256) AS layout"
        )
        layouts = materialize(
            headers.select("layout", "sample_ids").dropDuplicates(["layout"])
        )
        file_layouts = broadcast_if_small(
            headers.select("file_id", "layout"), self._n_files, self._file_bytes + 64
        )
        return records.join(file_layouts, "file_id").join(
            broadcast_if_small(layouts, layouts.count(), self._header_bytes), "layout"
        )


def explode_alt_alleles(variants: DataFrame) -> DataFrame:
    """Return one flat row per variant and alternate allele. `filters` is a string, empty if the variant passed."""
    return variants.selectExpr(
        "*", "posexplode(split(alt_alleles, ',')) AS (index, allele)"
    ).selectExpr(
        *VARIANT_KEY,
        "index + 1 AS allele_no",
        "allele",
        "rsid",
        "qual",
        "array_join(filters, ';') AS filters",
        "get(info.af, index) AS info_af",
        "info.mq AS info_mq",
    )


def format_entries_as_text(entries: DataFrame) -> DataFrame:
    """Format the `gt` and `ad` columns of imported entries as VCF strings, such as `0/1` and `7,5`."""
    return entries.selectExpr(
        *VARIANT_KEY,
        "sample_id",
        "array_join(CAST(gt AS array<string>), '/') AS gt",
        "coalesce(ad_text, array_join(CAST(ad AS array<string>), ',')) AS ad",
        "dp",
        "gq",
    )


def _parse_variant_key() -> list[Column]:
    """Parse the variant key columns from a record's `fields` array."""
    return [
        F.expr("get(fields, 0) AS contig"),
        parse_integer(F.expr("get(fields, 1)"), "bigint", "[0-9]{1,18}").alias("pos"),
        F.expr("get(fields, 3) AS ref_allele"),
        F.expr("get(fields, 4) AS alt_alleles"),
    ]


def _with_variant_key(records: DataFrame) -> DataFrame:
    sites = records.selectExpr(
        "*",
        f"split(substring_index(raw_line, '\\t', {_N_FIXED_FIELDS}), '\\t') AS fields",
    )
    return sites.select("*", *_parse_variant_key()).drop("fields")


def _classify(lines: DataFrame) -> DataFrame:
    """Assign each line a `status` and extract its raw site fields. Only invalid records retain `raw_line`."""
    status_sql = """
        CASE WHEN raw_line = '' THEN 'empty'
             WHEN startswith(raw_line, '#') THEN 'header'
             WHEN NOT n_fields <=> width THEN 'bad_width'
             WHEN pos > 0 AND contig NOT IN ('', '.') AND ref_allele NOT IN ('', '.') AND alt_alleles NOT IN ('', '.')
             THEN 'sound' ELSE 'bad_site' END"""
    return (
        lines.selectExpr(
            "*",
            f"split(raw_line, '\\t', {_N_FIXED_FIELDS}) AS fields",
            "octet_length(raw_line) - octet_length(replace(raw_line, '\\t')) + 1 AS n_fields",
        )
        .select("*", *_parse_variant_key())
        .selectExpr("*", f"{status_sql} AS status")
        .selectExpr(
            *LINE_KEY,
            "file_no",
            "status",
            *VARIANT_KEY,
            "get(fields, 2) AS rsid",
            "get(fields, 5) AS qual",
            "get(fields, 6) AS filters",
            "get(fields, 7) AS info",
            "if(status IN ('bad_width', 'bad_site'), raw_line, NULL) AS raw_line",
        )
    )


def _extract_info_value(key: str) -> Column:
    """Extract the value of the first INFO entry whose key matches exactly."""
    return F.expr(
        f"nullif(nullif(regexp_extract(info, '(?:^|;){key}=([^;]*)'), ''), '.')"
    )


def _explode_sample_fields(records: DataFrame) -> DataFrame:
    """Explode each record into one row per sample using its own FORMAT. Missing or malformed values become null."""
    format_keys = ("gt", "ad", "dp", "gq")
    sample_fields_sql = f"slice(fields, {_N_FIXED_FIELDS + 1}, size(fields))"
    raw_entries = (
        records.selectExpr(
            *VARIANT_KEY, "sample_ids", "split(raw_line, '\\t') AS fields"
        )
        .selectExpr("*", "split(get(fields, 8), ':') AS format")
        .selectExpr(
            "*",
            "size(split(alt_alleles, ',')) AS n_alternates",
            *(
                f"int(array_position(format, '{key.upper()}')) - 1 AS {key}_index"
                for key in format_keys
            ),
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(sample_ids, {sample_fields_sql})) AS (sample_id, cell)",
        )
        .selectExpr("*", "split(cell, ':') AS parts")
        .selectExpr(
            *VARIANT_KEY,
            "sample_id",
            "n_alternates",
            *(f"get(parts, {key}_index) AS {key}" for key in format_keys),
        )
        .withColumn(
            "is_plain_pair",
            matches(
                F.col("ad"), f"{_UNPADDED_COUNT_PATTERN},{_UNPADDED_COUNT_PATTERN}"
            ),
        )
    )
    # Fast path: nearly every AD is two unpadded integers. Only the rest need the general regex and a split.
    is_other_list = ~F.col("is_plain_pair") & matches(
        F.col("ad"), f"{_COUNT_PATTERN}(?:,{_COUNT_PATTERN})*+"
    )
    ad_pair = F.expr(
        "array(int(substring_index(ad, ',', 1)), int(substring_index(ad, ',', -1)))"
    )
    return raw_entries.select(
        *VARIANT_KEY,
        "sample_id",
        _parse_genotype().alias("gt"),
        F.when(F.col("is_plain_pair"), ad_pair)
        .when(is_other_list, F.split("ad", ",").cast("array<int>"))
        .alias("ad"),
        parse_integer(F.col("dp"), pattern=_COUNT_PATTERN).alias("dp"),
        parse_integer(F.col("gq"), pattern=_COUNT_PATTERN).alias("gq"),
        F.when(
            is_other_list & F.col("ad").rlike("(?<![0-9])0[0-9]"), F.col("ad")
        ).alias("ad_text"),
    )


def _parse_genotype() -> Column:
    """Parse GT into a sorted array of one or two valid allele indices, with a fast path for the three common calls."""
    first_allele, last_allele = (
        f"try_cast(substring_index(replace(gt, '|', '/'), '/', {index}) AS int)"
        for index in (1, -1)
    )
    return F.expr(rf"""
        CASE WHEN gt = '0/0' THEN array(0, 0)
             WHEN gt = '0/1' THEN array(0, 1)
             WHEN gt = '1/1' THEN array(1, 1)
             WHEN gt RLIKE r'\A[0-9]+(?:[/|][0-9]+)?\z' AND {first_allele} <= n_alternates AND {last_allele} <= n_alternates
             THEN sort_array(try_cast(split(replace(gt, '|', '/'), '/') AS array<int>))
        END""")
