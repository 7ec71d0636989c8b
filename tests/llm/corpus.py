"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu"],
    "ak": ["ak", "ir", "ot", "um"],
    "zh": ["жи", "ло", "ва", "ще"],
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "text_hash kept score shard slot block label digest fingerprint spans count message pool weight odd.name"
).split()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def generate_language_text(language, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, unusual separators, null and repeated IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "Ünï cödé\x1c 語 😀\x00 İ\tTAB\x0bx_y"),
        (9006, generate_text(9006, 30_000, 10**6)),
        (9007, "z" * 100_000),
        (None, generate_text(9008, 40)),
        (None, None),
        (9009, generate_text(9009, 40)),
        (9009, generate_text(9009, 40)),
        (9009, generate_text(9010, 40)),
        (-(2**63), generate_text(9011, 25)),
    ]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def covered(spans: list) -> list[int]:
    """Return the word indices covered by merged spans, asserting that no spans are adjacent or overlapping."""
    assert all(
        prev_span.end < next_span.start
        for prev_span, next_span in zip(spans, spans[1:])
    )
    return [word_idx for span in spans for word_idx in range(span.start, span.end)]


def fingerprint(text):
    words = split_on_whitespace(lower(text))
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component, using an all-pairs Hamming distance comparison."""
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups
