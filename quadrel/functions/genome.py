"""Column expressions for contigs, alleles and allele frequencies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_KEY = ["contig", "pos", "ref_allele", "alt_alleles"]

# The human chromosomes in genome order.
AUTOSOMES = [str(number) for number in range(1, 23)]
CHROMOSOMES = [*AUTOSOMES, "X", "Y", "MT"]


def contig_rank() -> Column:
    """Return the 1-based rank of `contig` in `CHROMOSOMES`. All other contigs share one rank and sort last."""
    quoted_names = ", ".join(f"'{name}'" for name in CHROMOSOMES)
    return F.expr(
        f"coalesce(nullif(array_position(array({quoted_names}), contig), 0), {len(CHROMOSOMES) + 1})"
    )


def genome_order() -> list[Column | str]:
    return [contig_rank(), *VARIANT_KEY]


def is_biallelic() -> Column:
    return F.expr("NOT contains(alt_alleles, ',')")


def panel_frequency() -> Column:
    """Return the first alternate allele's reference panel frequency, from the variant's INFO/AF field."""
    return F.expr("get(info.af, 0)")


def frequency_bin(frequency: Column) -> Column:
    """Bin an allele frequency as rare, low-frequency or common. Nulls are preserved."""
    return (
        F.when(frequency < 0.01, "< 1%")
        .when(frequency < 0.05, "1%-5%")
        .when(frequency.isNotNull(), ">5%")
    )


def allele_type(allele: str) -> Column:
    """Classify an allele against `ref_allele` as a transition, transversion, insertion or deletion.

    Returns null for anything else, such as `*`.
    """
    return F.expr(f"""
        CASE WHEN octet_length({allele}) = 1 AND octet_length(ref_allele) = 1 THEN
                 CASE WHEN ref_allele || {allele} IN ('AG', 'GA', 'CT', 'TC') THEN 'transition'
                      WHEN ref_allele != {allele} AND contains('ACGT', ref_allele) AND contains('ACGT', {allele})
                      THEN 'transversion' END
             WHEN {allele} = ref_allele THEN NULL
             WHEN startswith({allele}, ref_allele) THEN 'insertion'
             WHEN startswith(ref_allele, {allele}) THEN 'deletion'
        END""")
