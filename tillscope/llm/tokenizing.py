"""Tokenize documents inside Spark tasks using a `tokenizers` definition file."""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillscope.llm.texts import (
    to_binary_array,
    to_offsets_and_bytes,
    iter_chunk_slices,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")

# Settings of a tokenizer that lowercases, drops whitespace and splits around runs of letters.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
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
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORDS_REMEMBERED = 2_000_000
_WORDS_PER_CALL = 64


class TokenizedDocuments(NamedTuple):
    """A batch of documents, with their token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


class _WordTokenCache:
    """Per-worker cache of token ids by word. It is cleared when full."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([""]), pa.array([b""])

    def ids(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _WORDS_REMEMBERED:
            self._forget()
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = dict_encoded.dictionary.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode` without special tokens, truncation or padding.

    If the tokenizer's settings guarantee that a word's ids are independent of its context, each
    distinct word is encoded only once, which is about ten times as fast.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.wordwise = _is_wordwise(json.loads(definition))
        if self.wordwise:
            self._letter_runs = _WordTokenCache(_LetterRunEncoder(self._tokenizer))
            self._other_words = _WordTokenCache(partial(_encode_each, self._tokenizer))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        if self.wordwise:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.flatten().dictionary_encode()
            ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets, data = to_offsets_and_bytes(ids)
            offsets = offsets[words.offsets.to_numpy()]
        else:
            offsets, data = to_offsets_and_bytes(_encode_each(self._tokenizer, texts))
        return np.diff(offsets) // ID_TYPE.itemsize, data.view(ID_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting `Word,` into `word` and `,` so variants share a cache entry."""
        prefixes = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        combined_lengths = pc.add(
            pc.binary_length(prefixes), pc.binary_length(suffixes)
        )
        is_splittable = pc.equal(combined_lengths, pc.binary_length(words))
        return pc.binary_join_element_wise(
            self._letter_runs.ids(
                pc.if_else(is_splittable, pc.ascii_lower(prefixes), "")
            ),
            self._other_words.ids(pc.if_else(is_splittable, suffixes, words)),
            b"",
        )


class _LetterRunEncoder:
    """Encodes runs of Latin letters in batches, bypassing the tokenizer's slow regexes."""

    def __init__(self, tokenizer: Tokenizer):
        def to_byte_level(letter: str) -> str:
            normalized = tokenizer.normalizer.normalize_str(letter)
            return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

        self._tokenizer = tokenizer
        self._spelling = [
            to_byte_level(c) if c in _LATIN_LETTERS else c for c in map(chr, range(256))
        ]
        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def __call__(self, runs: pa.Array) -> pa.Array:
        offsets = np.append(np.arange(0, len(runs), _WORDS_PER_CALL), len(runs))
        lines = "\n".join(
            pc.binary_join(pa.ListArray.from_arrays(offsets, runs), " ").to_pylist()
        )
        byte_level_lines = pa.array(lines.translate(self._spelling).split("\n"))
        _, data = to_offsets_and_bytes(
            _encode_each(self._model_alone, byte_level_lines)
        )
        # Each run has exactly one end-of-word token, unless a letter is out of vocabulary.
        ends = np.flatnonzero(self._ends_word[data.view(ID_TYPE)]) + 1
        if len(ends) != len(runs):
            return _encode_each(self._tokenizer, runs)
        return to_binary_array(np.append(0, ends) * ID_TYPE.itemsize, data)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    ids_per_text = (encode([text.as_py()])[0].ids for text in texts)
    return pa.array(
        [np.array(ids, ID_TYPE).tobytes() for ids in ids_per_text], pa.binary()
    )


def _is_wordwise(settings: dict) -> bool:
    def is_single_word_token(token: dict) -> bool:
        content = token["content"]
        is_bracketed = content[0] in "<[" and any(map(str.isalpha, content))
        return is_bracketed and content.split() == [content]

    return bool(
        (settings["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (settings["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRETOKENIZERS
        and settings["model"].get("end_of_word_suffix")
        and not settings["model"].get("dropout")
        and all(map(is_single_word_token, settings["added_tokens"]))
    )


class DocumentTokenizer:
    """Tokenizes documents in Spark tasks and appends `end_id` to each.

    The tokenizer file is read once and broadcast, so executors need no local copy. Each Python
    worker builds one encoder and caches it for as long as it holds the broadcast variable.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.id_limit = (
            max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
        )
        self._end_id = end_id
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    @staticmethod
    def input(docs: DataFrame) -> DataFrame:
        """Select the columns that `encode` expects."""
        return docs.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch], chunk_bytes: int = 4 << 20
    ) -> Iterator[TokenizedDocuments]:
        """Yield tokenized documents in order, in chunks of up to roughly `chunk_bytes` of text."""
        worker_state = self._per_worker.value
        if "encoder" not in worker_state:
            # Disable tokenizer parallelism because Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
                lengths, ids = worker_state["encoder"].encode(batch["text"][chunk])
                ids = np.insert(ids, np.cumsum(lengths), self._end_id)
                yield TokenizedDocuments(batch["doc_id"][chunk], lengths + 1, ids)
