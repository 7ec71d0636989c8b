"""Toxicity classification using a bag-of-subwords model (based on Joulin et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams and scored by a linear softmax
classifier. The embeddings and classifier are trained jointly in NumPy on a bounded sample. An unseen misspelling
still shares most of its n-grams, and therefore most of its embeddings, with the original word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrel.llm import arrays
from quadrel.llm.documents import chunk_ranges
from quadrel.llm.learning import Adam, balanced_sample, softmax
from quadrel.llm.words import ALPHANUMERIC, Words
from quadrel.scaling import broadcast_if_small

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22
_TRAINING_CHUNK_BYTES = 256 << 10
# Relative term frequencies at which each n-gram is tested: any occurrence, then 1/16,384 up to 1/256.
_FREQUENCY_THRESHOLDS = np.append(0, 2.0 ** np.arange(-14, -7))
# A predictive n-gram is a tiny fraction of a text's n-grams, so its embedding needs a large norm to affect the mean.
_MAX_GAIN = 50


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The sample is capped at `max_documents` untruncated labelled texts and `max_bytes` in total.

    An n-gram's embedding stays zero unless the G statistic of its association with the label reaches `min_evidence`.
    This prevents overfitting to rare n-grams on small samples. Long non-toxic texts contain almost every n-gram, so
    an n-gram also qualifies if the texts in which it is *frequent* are skewed towards one label.
    """

    max_documents: int = 4000
    max_bytes: int = 16 << 20
    min_evidence: float = 8.0
    steps: int = 200
    rate: float = 0.1
    weight_decay: float = 1e-4
    embedding_size: int = 8
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `embeddings` has one row per hashed n-gram in `buckets`; all others embed to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Nulls and texts without words use only the bias."""

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._score(texts[chunk]) for chunk in chunk_ranges(texts)]
                )
            )

        return score_texts(
            (F.col(text) if isinstance(text, str) else text).cast("string")
        )

    def _score(self, texts: pa.Array) -> np.ndarray:
        """Score a batch. The output layer is linear, so it is applied first and logits are summed once per word."""
        bags = _Bags.of(texts)
        matched, rows = _lookup_buckets(self.buckets, bags.buckets)
        logit_sums = (
            bags.sum_by_text(
                np.bincount(bags.ngram_words[matched], logits[rows], len(bags.n_ngrams))
            )
            for logits in (self.embeddings @ self.output).T
        )
        return softmax(
            np.stack(list(logit_sums), axis=1) / bags.sizes()[:, None] + self.bias
        )[:, 1]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace the `score` and `predicted` columns. `predicted` is 1 for scores at or above the threshold.

    Scoring reads only `text`, without truncation. Null and empty texts get the model's bias-only score. Duplicate
    rows are kept and scored, and empty input produces an empty result.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on document `text`, joined on `doc_id` to `labels` whose `toxic` value is 0 or 1.

    Null ids and other label values are skipped. Labels are deduplicated per document, with toxic taking precedence.
    Texts are also deduplicated. If there are no labelled documents, the model scores every text close to 0.
    """
    return _fit(_training_sample(docs, labels, config), config)


def _fit(sample: pa.Table, config: ToxicityTrainingConfig) -> ToxicityModel:
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    dim = config.embedding_size
    if not len(sample):
        return ToxicityModel(
            np.empty(0, int),
            np.empty((0, dim)),
            np.zeros((dim, 2)),
            np.array([5.0, -5.0]),
        )
    chunks = list(chunk_ranges(sample["text"], _TRAINING_CHUNK_BYTES))

    candidates, doc_freqs = _count_document_frequencies(sample["text"], labels, chunks)
    g_stats, log_odds = _strongest_association(
        doc_freqs, np.bincount(labels, minlength=2)
    )
    is_selected = g_stats >= config.min_evidence
    buckets = candidates[is_selected]
    scales = (np.minimum(g_stats, _MAX_GAIN) * log_odds)[is_selected]
    chunk_features = [
        _Bags.of(sample["text"][chunk]).shares(buckets, chunk.start) for chunk in chunks
    ]
    text_ids, ngram_ids, term_freqs = map(np.concatenate, zip(*chunk_features))

    # Learn each embedding relative to its scale, so weight decay penalises weakly predictive n-grams the most.
    rng = np.random.default_rng(config.seed)
    values = term_freqs * scales[ngram_ids]
    unscaled = np.zeros((len(buckets), dim))
    output = rng.normal(0, 1, (dim, 2))
    bias = np.zeros(2)
    optimiser = Adam([unscaled, output, bias], config.rate, config.steps)
    decay = config.weight_decay
    # With two classes only the logit difference matters, and the two errors have opposite signs.
    signs = np.array([-1.0, 1.0])
    for _ in range(config.steps):
        margins = np.bincount(
            text_ids, values * (unscaled @ output @ signs)[ngram_ids], len(labels)
        )
        errors = (
            (softmax(np.outer(margins, signs / 2) + bias)[:, 1] - labels)
            * weights
            / weights.sum()
        )
        grads = np.outer(
            np.bincount(ngram_ids, values * errors[text_ids], len(buckets)), signs
        )
        optimiser.step(
            [
                grads @ output.T + decay * unscaled,
                unscaled.T @ grads + decay * output,
                errors.sum() * signs,
            ]
        )
    return ToxicityModel(buckets, unscaled * scales[:, None], output, bias)


def _training_sample(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> pa.Table:
    """Collect the training sample. Ids are sampled first, so the corpus only needs a bounded broadcast join."""
    valid = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled = balanced_sample(
        valid.groupBy("doc_id").agg(F.max("label").alias("label")), config.max_documents
    )
    texts = docs.selectExpr("doc_id", "nvl(string(text), '') AS text")
    within_limit = texts.filter(F.octet_length("text") <= config.max_bytes)
    joined = within_limit.join(
        broadcast_if_small(sampled, config.max_documents), "doc_id"
    )
    per_id = joined.groupBy("draw", "label", "weight").agg(F.max("text").alias("text"))
    deduplicated = per_id.groupBy("text", "label", "weight").agg(
        F.min("draw").alias("draw")
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(Window.orderBy("draw"))
    return (
        deduplicated.withColumn("fits", cumulative_bytes <= config.max_bytes)
        .filter("fits")
        .toArrow()
    )


def _count_document_frequencies(
    texts: pa.ChunkedArray, labels: np.ndarray, chunks: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in multiple texts and their document frequencies by label and term frequency bin."""
    doc_freqs = np.zeros(
        (1 << BUCKET_BITS, 2, len(_FREQUENCY_THRESHOLDS)),
        np.min_scalar_type(len(texts)),
    )
    for chunk in chunks:
        text_ids, buckets, term_freqs = _Bags.of(texts[chunk]).all_shares()
        indices = (
            buckets,
            labels[chunk][text_ids],
            np.digitize(term_freqs, _FREQUENCY_THRESHOLDS) - 1,
        )
        np.add.at(
            doc_freqs.ravel(),
            np.ravel_multi_index(indices, doc_freqs.shape),
            doc_freqs.dtype.type(1),
        )
    recurring = np.flatnonzero(doc_freqs.sum(axis=(1, 2), dtype=doc_freqs.dtype) > 1)
    return recurring, doc_freqs[recurring]


def _strongest_association(
    doc_freqs: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's `_association` at the frequency threshold that best separates the labels."""
    best = np.zeros((2, len(doc_freqs)))
    cumulative_freqs = np.zeros((2, len(doc_freqs)), np.int64)
    for bin_freqs in doc_freqs.T[::-1]:
        cumulative_freqs += bin_freqs
        current = _association(cumulative_freqs, class_counts)
        best = np.where(current[0] >= best[0], current, best)
    return best


def _association(doc_freqs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Compute a row of G statistics and a row of absolute log odds ratios from per-label document frequencies."""
    unique_pairs, inverse = np.unique(
        doc_freqs[0] << 32 | doc_freqs[1], return_inverse=True
    )
    present = np.stack(np.divmod(unique_pairs, 1 << 32))
    observed = np.stack([present, class_counts[:, None] - present])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_counts[:, None] / class_counts.sum()
    )
    g_stats = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    log_odds = np.log((observed[0] + 0.5) / (observed[1] + 0.5))
    return np.stack([g_stats, np.abs(log_odds[1] - log_odds[0])])[:, inverse]


def _lookup_buckets(
    known_buckets: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching entries in `buckets` and in the sorted `known_buckets`."""
    is_known = np.zeros(1 << BUCKET_BITS, bool)
    is_known[known_buckets] = True
    matched = np.flatnonzero(is_known[buckets])
    return matched, np.searchsorted(known_buckets, buckets[matched])


@dataclass(frozen=True)
class _Bags:
    """Bags of n-grams, stored as two mappings: texts to words, and distinct words to n-gram buckets."""

    n_texts: int
    texts: np.ndarray
    words: np.ndarray
    ngram_words: np.ndarray
    buckets: np.ndarray
    n_ngrams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "_Bags":
        words = Words.split(texts, ALPHANUMERIC)
        word_ids, vocabulary = words.encode()
        delimited = b"<" + b"><".join(vocabulary.to_pylist()) + b">"
        code_points = np.frombuffer(
            delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        char_to_word = np.cumsum(code_points == ord("<"), dtype=np.int32) - 1
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        parent_words = []
        buckets = []
        for length in range(1, NGRAM_LENGTHS.stop):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if length in NGRAM_LENGTHS:
                within_word = char_to_word[: len(hashes)] == char_to_word[length - 1 :]
                parent_words.append(char_to_word[: len(hashes)][within_word])
                buckets.append(
                    (hashes >> 64 - BUCKET_BITS).astype(np.int32)[within_word]
                )
        ngram_words = np.concatenate(parent_words)
        n_ngrams = np.bincount(ngram_words, minlength=len(vocabulary))
        return cls(
            len(texts),
            arrays.parent_indices(words.counts),
            word_ids,
            ngram_words,
            np.concatenate(buckets),
            n_ngrams,
        )

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, word_values[self.words], self.n_texts)

    def sizes(self) -> np.ndarray:
        """Return the number of n-grams in each text, with a minimum of 1."""
        return np.maximum(self.sum_by_text(self.n_ngrams), 1)

    def all_shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return relative term frequencies as a sparse COO matrix of (text index, bucket, frequency)."""
        return self._shares(self.ngram_words, self.buckets)

    def shares(
        self, known_buckets: np.ndarray, text_offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `all_shares` filtered to and indexed by `known_buckets`, with text indices from `text_offset`."""
        matched, bucket_indices = _lookup_buckets(known_buckets, self.buckets)
        text_ids, bucket_indices, term_freqs = self._shares(
            self.ngram_words[matched], bucket_indices
        )
        return text_ids + text_offset, bucket_indices, term_freqs

    def _shares(
        self, ngram_words: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ngram_counts = np.bincount(ngram_words, minlength=len(self.n_ngrams))
        indices = arrays.expand_ranges(
            arrays.lengths_to_offsets(ngram_counts)[self.words],
            ngram_counts[self.words],
        )
        pairs = (
            np.repeat(self.texts << 32, ngram_counts[self.words])
            | feature_ids[np.argsort(ngram_words)][indices]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts / self.sizes()[pairs >> 32]
