"""Dense, brute-force, single-machine reference implementations for validating the Spark statistical operators."""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from quadrel.plans.inputs_sql import CLEANED, ENTRIES, KEY, TRAITS, VCF_ENTRIES
from tests.helpers import collect_sorted_rows, run_sql, write_tables


@dataclass
class DenseMatrix:
    """A variants-by-samples dosage matrix, with NaN for missing calls. Samples are sorted by ID."""

    keys: list[tuple]
    samples: list[dict]
    dosages: np.ndarray

    @classmethod
    def read(cls, data_dir: str, cleaned: bool = False) -> "DenseMatrix":
        ctes = f"WITH {CLEANED if cleaned else f'{TRAITS}, {ENTRIES}'}"
        variants, samples, calls = (
            ("kept_variants", "kept_samples", "kept_calls")
            if cleaned
            else ("variants", "traits", "entries")
        )
        keys = [
            tuple(row.values())
            for row in run_sql(
                data_dir, f"{ctes} SELECT {KEY} FROM {variants}"
            ).to_pylist()
        ]
        sample_records = run_sql(
            data_dir, f"{ctes} SELECT * FROM {samples} ORDER BY sample_id"
        ).to_pylist()
        row_by_key = {key: row for row, key in enumerate(keys)}
        column_by_sample = {
            sample["sample_id"]: column for column, sample in enumerate(sample_records)
        }
        dosages = np.full((len(keys), len(sample_records)), np.nan)
        called = run_sql(
            data_dir,
            f"{ctes} SELECT {KEY}, sample_id, dosage FROM {calls} WHERE gt IS NOT NULL",
        )
        for *key, sample_id, dosage in zip(*called.to_pydict().values()):
            dosages[row_by_key[tuple(key)], column_by_sample[sample_id]] = dosage
        return cls(keys, sample_records, dosages)

    @property
    def sample_ids(self) -> list[str]:
        return [sample["sample_id"] for sample in self.samples]

    def trait(self, name: str) -> np.ndarray:
        return np.array([sample[name] for sample in self.samples], dtype=float)

    def normalised(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, allele frequencies and normalised dosage matrix Z of the polymorphic variants."""
        frequencies = (
            np.nansum(self.dosages, axis=1)
            / np.isfinite(self.dosages).sum(axis=1).clip(1)
            / 2
        )
        (idx,) = np.nonzero((frequencies > 0) & (frequencies < 1))
        p = frequencies[idx, None]
        return (
            idx,
            p[:, 0],
            np.nan_to_num(
                (self.dosages[idx] - 2 * p) / np.sqrt(2 * p * (1 - p) * len(idx))
            ),
        )

    def components(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return PCA eigenvalues, scores and loadings from a full singular value decomposition."""
        u, s, vt = np.linalg.svd(self.normalised()[2], full_matrices=False)
        k = min(k, np.count_nonzero(s > 1e-6))
        signs = np.array([np.sign(max(vector, key=abs)) for vector in vt[:k]])
        return s[:k] ** 2, vt[:k].T * s[:k] * signs, u[:, :k] * signs

    def scan(self, fit, y: np.ndarray, *covariates: np.ndarray) -> list[tuple]:
        """Return each variant's key, sample count and `fit` result, with mean-imputed dosage as the first predictor."""
        null_design = np.column_stack([np.ones(len(y)), *covariates])
        mask = np.isfinite(y) & np.isfinite(null_design).all(axis=1)
        rows = []
        for key, x in zip(self.keys, self.dosages[:, mask]):
            imputed = np.where(
                np.isnan(x), np.nansum(x) / max(1, np.isfinite(x).sum()), x
            )
            rows.append(
                (
                    *key,
                    int(mask.sum()),
                    *fit(np.column_stack([imputed, null_design[mask]]), y[mask]),
                )
            )
        return rows

    def ancestry_adjusted_scan(self) -> list[tuple]:
        _, scores, _ = self.components(3)
        return self.scan(
            least_squares,
            self.trait("caffeine_consumption"),
            self.trait("is_female"),
            scores,
        )


def _is_estimable(design: np.ndarray) -> bool:
    return len(design) > design.shape[1] == np.linalg.matrix_rank(design)


def student_t_tail(t: float, dof: int) -> float:
    """Return the two-sided p-value by integrating the Student's t density over the angle atan(t / sqrt(dof))."""
    nodes, weights = _QUADRATURE
    width = math.pi / 2 - math.atan(abs(t) / math.sqrt(dof))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(scale * width * weights @ np.sin(width * (nodes + 1) / 2) ** (dof - 1))


_QUADRATURE = np.polynomial.legendre.leggauss(400)


def least_squares(design: np.ndarray, y: np.ndarray) -> tuple:
    if not _is_estimable(design):
        return None, None, None, None
    coefficients, (rss,), _, _ = np.linalg.lstsq(design, y)
    if rss < 1e-9:
        return None, None, None, None
    dof = design.shape[0] - design.shape[1]
    std_error = math.sqrt(rss / dof * np.linalg.inv(design.T @ design)[0, 0])
    return (
        coefficients[0],
        std_error,
        coefficients[0] / std_error,
        student_t_tail(coefficients[0] / std_error, dof),
    )


def logistic(design: np.ndarray, y: np.ndarray) -> tuple:
    coefficients = np.zeros(design.shape[1])
    for _ in range(100 if _is_estimable(design) else 0):
        p = 1 / (1 + np.exp(-design @ coefficients))
        covariance = np.linalg.inv(design.T * (p * (1 - p)) @ design)
        step = covariance @ design.T @ (y - p)
        coefficients += step
        if np.abs(coefficients).max() > 15:
            break
        if np.abs(step).max() < 1e-10 and np.abs(coefficients).max() <= 10:
            std_error = math.sqrt(covariance[0, 0])
            return (
                coefficients[0],
                std_error,
                math.erfc(abs(coefficients[0]) / std_error / math.sqrt(2)),
            )
    return None, None, None


def import_vcf_with_duckdb(data_dir: str, output_dir: Path) -> str:
    """Parse the VCF delivery in `data_dir` with DuckDB, write the matrix to `output_dir` and return that path."""
    entries_sql = f"SELECT {KEY}, sample_id, gt, string_split(ad, ',')::INT[] AS ad, dp, gq FROM delivered"
    genotypes = collect_sorted_rows(
        run_sql(data_dir, f"WITH {VCF_ENTRIES} {entries_sql}")
    )
    return write_tables(
        output_dir,
        cohort=list({row[4:5] for row in genotypes}),
        variants=list({(*row[:4], None, None, None, None) for row in genotypes}),
        genotypes=genotypes,
        phenotypes=collect_sorted_rows(run_sql(data_dir, "SELECT * FROM phenotypes")),
    )
