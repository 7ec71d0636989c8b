"""Encode full texts as token IDs using a tokenizer definition from the `tokenizers` library."""

import json
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quadrel.llm import arrays
from quadrel.llm.words import LOWER_CASE, Words
from quadrel.scaling import fits_broadcast

MAX_CACHED_WORDS = 1_000_000

# The pipeline of tokenizers that lowercase, drop whitespace and encode each run of letters or symbols independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])


class Encoder:
    """A batch encoder that produces the same token IDs as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer encodes words independently, each distinct word is encoded once and cached, which is several
    times faster. The cache is stored in a broadcast value, which each Python worker reuses across tasks.
    """

    def __init__(self, spark: SparkSession, definition: str) -> None:
        if not fits_broadcast(1, len(definition)):
            raise ValueError(
                "The vocabulary file is too large to be loaded by every task."
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self._by_word = (
            normalizers == _WORD_NORMALIZERS and pre_tokenizers == _WORD_PRE_TOKENIZERS
        )
        # Lowercasing early could change how a combining mark composes or whether a special token matches.
        self._needs_context = "|".join(
            [r"\pM", *(re.escape(token["content"]) for token in config["added_tokens"])]
        )
        self.id_type = (
            np.uint16
            if max(Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
            else np.uint32
        )

    @property
    def _tokenizer(self) -> Tokenizer:
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        return state["tokenizer"]

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as one binary value of packed `id_type` token IDs. Texts must not be null."""
        if not self._by_word:
            return self._encode_whole(texts)
        needs_fallback = pc.match_substring_regex(
            texts, self._needs_context, ignore_case=True
        )
        encoded_by_word = self._encode_by_word(pc.if_else(needs_fallback, "", texts))
        return pc.replace_with_mask(
            encoded_by_word,
            needs_fallback,
            self._encode_whole(texts.filter(needs_fallback)),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.BinaryArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        words = _split_trailing_punctuation(Words.split(texts, LOWER_CASE))
        word_ids, vocabulary = words.encode()
        state = self._shared.value
        if "known" not in state or len(state["known"].words) > MAX_CACHED_WORDS:
            state["known"] = _WordCache(self._tokenizer, self.id_type)
        # Deduplicate the vocabulary: a word appears twice if it occurs both before a space and before punctuation.
        distinct = vocabulary.dictionary_encode()
        token_ids = state["known"].ids_of(distinct.dictionary).take(distinct.indices)
        return pc.binary_join(
            arrays.list_column(words.text_offsets, token_ids.take(word_ids)), b""
        )


class _LetterTranslationTable(dict):
    """A `str.translate` table mapping letters to their normalized, pre-tokenized form and anything else to a space."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        sample_word = self._tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
        (pre_token, _), *remaining = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            sample_word
        )
        self[code_point] = " " if remaining else pre_token[1:-1]
        return self[code_point]


class _WordCache:
    """A cache of token IDs by word, stored in Arrow arrays that use a fifth of the memory of a dict."""

    def __init__(self, tokenizer: Tokenizer, id_type: type) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._letters = _LetterTranslationTable(tokenizer)
        self._type_code = np.dtype(id_type).char
        self.words = self._ids = pa.chunked_array([], pa.binary())

    def ids_of(self, vocabulary: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token IDs of each word, encoding and caching any misses. The words must be distinct."""
        indices = pc.index_in(self.words, vocabulary)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(vocabulary)), cached_indices)
        new_words = vocabulary.take(new_indices)
        new_ids = pa.array(
            map(self._encode, new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        if len(new_words):
            self.words = pa.chunked_array([*self.words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(cached_indices, new_indices))
        )

    def _encode(self, word: bytes) -> bytes:
        """Encode one word. Letter-only words go directly to the tokenizer's model, at a quarter of the cost."""
        text = word.decode(errors="replace")
        pre_token = text.translate(self._letters)
        if " " not in pre_token and unicodedata.is_normalized("NFC", text):
            token_ids = [token.id for token in self._model.tokenize(pre_token)]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self._type_code, token_ids).tobytes()


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing punctuation mark after an ASCII letter or digit into its own word, as the tokenizer would."""
    last_offsets = words.byte_offsets[1:] - 2
    split_offsets = last_offsets[
        _IS_PUNCTUATION[words.data[last_offsets]]
        & _IS_ALPHANUMERIC[words.data[last_offsets - 1]]
    ]
    offsets = np.sort(np.append(words.byte_offsets, split_offsets))
    return Words(
        words.data,
        offsets,
        np.searchsorted(offsets, words.byte_offsets[words.text_offsets]),
    )
