"""Language identification using a convolutional network over UTF-8 bytes.

The network embeds a fixed-length window of bytes, applies filters of several widths, max-pools each filter's output,
and computes language probabilities with a softmax. It is trained in NumPy on a bounded sample. Inference runs in
batches on the executors and covers every window of every text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.llm import arrays
from quadrel.llm.documents import chunk_ranges
from quadrel.llm.learning import Adam, balanced_sample, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 5)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_BATCH_WINDOWS = 32


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters. Up to `max_documents` documents each contribute one excerpt of `excerpt_chars`."""

    max_documents: int = 4000
    excerpt_chars: int = 1000
    steps: int = 600
    rate: float = 0.02
    embedding_size: int = 8
    filters_per_width: int = 16
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """CNN weights. `filters` has shape (max width * embedding size, n_filters); narrower filters are zero-padded."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and `score`, its length-weighted mean probability over all windows.

        Returns `und` and 0 if the text is null or has no letters, or if the model has no languages.
        """

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[chunk]) for chunk in chunk_ranges(texts)]
            )

        return identify((F.col(text) if isinstance(text, str) else text).cast("string"))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients in parameter order, backpropagating only through the pooled maxima."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        features, grad_logits = self._classify(feature_maps)
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embeddings.shape[1]
        )
        patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            rows, max_positions
        ].ravel()
        grad_embeddings = np.stack(
            [np.bincount(patch_bytes, values, 256) for values in grad_patches.T], axis=1
        )
        grad_filters = np.einsum(
            "wfp,wf->pf", patches[max_positions, rows], grad_pooled
        ) * (self.filters != 0)
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows)[1])[1]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patch_view = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: self.embeddings.shape[1]
        ]
        patches = np.ascontiguousarray(patch_view.swapaxes(0, 1))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        return features, softmax(features @ self.output + self.output_bias)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        corpus = _PaddedTexts(texts)
        n_windows = -(-corpus.sizes // WINDOW_BYTES) * (
            has_letter & bool(self.languages)
        )
        text_indices = arrays.parent_indices(n_windows)
        starts = (
            arrays.expand_ranges(np.zeros_like(n_windows), n_windows) * WINDOW_BYTES
        )
        weights = (
            np.minimum(corpus.sizes[text_indices] - starts, WINDOW_BYTES)
            / corpus.sizes[text_indices]
        )
        probs = np.zeros((len(text_indices), len(self.languages)))
        for batch_start in range(0, len(text_indices), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            probs[batch] = self.probabilities(
                corpus.windows(text_indices[batch], starts[batch])
            )
        scores = np.stack(
            [
                np.zeros(len(texts)),
                *(np.bincount(text_indices, weights * p, len(texts)) for p in probs.T),
            ]
        )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predictions, np.minimum(scores.max(axis=0), 1.0)], ["lang_pred", "score"]
        )


class _PaddedTexts:
    """Concatenated texts with A-Z lower-cased, padded with spaces so that no window spans two texts."""

    _LENGTH = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        self._offsets = (
            arrays.lengths_to_offsets(self.sizes + self._LENGTH) + self._LENGTH
        )
        data = np.frombuffer(
            (b" " * self._LENGTH).join([b"", *raw, b""]).lower(), np.uint8
        )
        self._windows = sliding_window_view(data, self._LENGTH)

    def windows(self, text_indices: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return overlapping windows that start one byte early, to cover every byte n-gram and word boundary."""
        return self._windows[self._offsets[text_indices] + starts - 1]


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, weighting all languages equally.

    Rows with a null `lang` or no letters in their text are skipped. If no rows remain, the model has no
    languages. Duplicates count once, and other columns are ignored.
    """
    examples = docs.selectExpr("string(lang) AS label", "string(text) AS text").filter(
        F.col("text").rlike(r"\p{L}")
    )
    start = (
        F.pmod(
            F.hash("text"),
            F.greatest(F.length("text") - config.excerpt_chars, F.lit(0)) + 1,
        )
        + 1
    )
    excerpts = examples.dropna().withColumn(
        "text", F.substring("text", start, F.lit(config.excerpt_chars))
    )
    sample = balanced_sample(excerpts, config.max_documents).toArrow()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(config.seed)
    embedding_size = config.embedding_size
    widths = np.repeat(FILTER_WIDTHS, config.filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * embedding_size)[:, None] < widths * embedding_size
    )
    initial_values = [
        rng.normal(0, 0.5, (256, embedding_size)),
        rng.normal(0, (widths * embedding_size) ** -0.5, filter_mask.shape)
        * filter_mask,
        np.zeros(len(widths)),
        rng.normal(0, 0.05, (len(widths), len(languages))),
        np.zeros(len(languages)),
    ]
    parameters = [values.astype(np.float32) for values in initial_values]
    model = LanguageModel(tuple(languages), *parameters)
    if not len(labels):
        return model

    corpus = _PaddedTexts(sample["text"])
    optimiser = Adam(parameters, config.rate, config.steps)
    sampling_probs = (
        corpus.sizes / np.bincount(labels, corpus.sizes)[labels] / len(languages)
    )
    for batch in rng.choice(
        len(labels), (config.steps, _BATCH_WINDOWS), p=sampling_probs
    ):
        # Randomly truncate windows so the model also handles short texts and the last window of long ones.
        lengths = np.exp(
            rng.uniform(np.log(8), np.log(4 * WINDOW_BYTES), len(batch))
        ).astype(int)
        windows = corpus.windows(
            batch, rng.integers(np.maximum(corpus.sizes[batch] - lengths, 0) + 1)
        )
        windows[np.arange(windows.shape[1]) > lengths[:, None]] = ord(" ")
        optimiser.step(model.gradients(windows, labels[batch]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` from `LanguageModel.predict`, overwriting existing columns with those names.

    Only `text` is read, without truncation. Ties go to the first language in sort order. Duplicate rows are each
    scored, and empty input returns an empty result.
    """
    prediction = model.predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all model languages) with a score of at least `min_score`.

    Texts without letters are dropped. A model with no languages keeps all other rows. All columns are preserved.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict("text")
    is_target_language = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    return docs.filter(is_target_language & (prediction["score"] >= min_score))
