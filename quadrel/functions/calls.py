"""Column expressions for a single genotype matrix entry.

They use `gt`, the call's one or two allele indices (null when missing), and `ad`, the read depth per allele.
They are evaluated once per genotype, so they index the arrays instead of iterating over them where possible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UNROLLED_TERMS = 8
_FIRST_ALLELE = "get(gt, 0)"
_SECOND_ALLELE = "get(gt, 1)"
_IS_HET = f"{_FIRST_ALLELE} != coalesce({_SECOND_ALLELE}, {_FIRST_ALLELE})"


def is_het() -> Column:
    """Return whether the call is heterozygous. Always false for a haploid call."""
    return F.expr(_IS_HET)


def genotype_class() -> Column:
    """Classify the call as `hom_ref`, `het` or `hom_var`; null for a missing call."""
    return F.expr(
        f"CASE WHEN {_IS_HET} THEN 'het' WHEN {_FIRST_ALLELE} = 0 THEN 'hom_ref' WHEN {_FIRST_ALLELE} > 0 THEN 'hom_var' END"
    )


def dosage() -> Column:
    """Return the number of alternate alleles in the call, or null for a missing call."""
    return F.expr(f"int({_FIRST_ALLELE} > 0) + int(coalesce({_SECOND_ALLELE}, 0) > 0)")


def total_reads(max_ad_len: int | None = None) -> Column:
    """Sum `ad`. If its maximum length is known and small, the sum is unrolled so that Spark can use codegen."""
    if max_ad_len is not None and max_ad_len <= _MAX_UNROLLED_TERMS:
        return F.expr(
            " + ".join(
                [
                    "bigint(get(ad, 0))",
                    *(f"coalesce(get(ad, {i}), 0)" for i in range(1, max_ad_len)),
                ]
            )
        )
    return F.expr(
        "if(size(ad) = 2, bigint(ad[0]) + ad[1], aggregate(ad, 0L, (total, reads) -> total + reads))"
    )


def allele_balance(max_ad_len: int | None = None) -> Column:
    """Return the first alternate allele's fraction of reads, or null if its depth is missing or there are no reads."""
    return F.try_divide(F.expr("get(ad, 1)"), total_reads(max_ad_len))


def call_aggregates() -> dict[str, Column]:
    """Return the additive aggregates needed for a variant's allele frequency and Hardy-Weinberg test.

    The three genotype classes count diploid calls only, and `alt_count` counts only the first alternate allele.
    """
    return {
        "n_called": F.count("gt"),
        "allele_total": F.expr("sum(array_size(gt))"),
        "alt_count": F.expr(
            f"sum(int({_FIRST_ALLELE} <=> 1) + int({_SECOND_ALLELE} <=> 1))"
        ),
        "n_hom_ref": F.expr(f"count_if({_FIRST_ALLELE} = 0 AND {_SECOND_ALLELE} = 0)"),
        "n_het": F.expr(f"count_if({_FIRST_ALLELE} != {_SECOND_ALLELE})"),
        "n_hom_var": F.expr(
            f"count_if({_FIRST_ALLELE} > 0 AND {_FIRST_ALLELE} = {_SECOND_ALLELE})"
        ),
    }


def alt_frequency() -> Column:
    """Compute the first alternate allele's frequency from `call_aggregates`, without folding to the minor allele."""
    return F.expr("try_divide(alt_count, allele_total)")
