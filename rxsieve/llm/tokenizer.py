"""Cached batch tokenization that returns the same ids as ``tokenizers`` or ``sentencepiece``.

Texts are split into pre-tokens at boundaries where the tokenizer is guaranteed to split too. Each
Python worker caches the ids of its most frequent pre-tokens and calls the library on cache misses.
A pre-token here may span several of the library's own pre-tokens, as in ``" don't"``.
"""

import hashlib
import json
import os
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rxsieve.llm.arrays import lengths_to_offsets, pack, unpack

ID_TYPE = np.dtype("<u4")
TOKENIZE_BATCH_BYTES = 4 << 20

_CACHE_BYTES = 20 << 20
_PRE_TOKENS_PER_CALL = 256

# Every non-ASCII character that is classified as whitespace in any Unicode version.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200C))
)
_SPACES, _STOPS = " \n", ".,;:!?"
# Safe to concatenate: at each join, whitespace follows a visible character, which marks a word end.
_JOINABLE_PATTERN = rf"(?s)\A[{_SPACES}].*[^\x00-\x20{_UNICODE_SPACES}]\z"
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`; append to override the field.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# The split pattern of word-level BPE tokenizers, and the normalizers that are safe to run per word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(directory, file_name)


class WorkerTokenizer:
    """A per-process tokenizer with a pre-token cache limited to ``cache_bytes``."""

    def __init__(
        self, definition: str | bytes, cuts_words: bool, cache_bytes: int = _CACHE_BYTES
    ):
        self._cuts_words = cuts_words
        self._cache_bytes = cache_bytes
        self._cached = self._cached_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self.library = self._load(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the per-text offsets."""
        pre_tokens, text_offsets = self.split(texts)
        ids, pre_token_offsets = unpack(self.encode_pre_tokens(pre_tokens), ID_TYPE)
        return ids, pre_token_offsets[text_offsets]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of ``texts`` and the per-text offsets."""
        data, offsets = unpack(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts_words:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed ids of each pre-token, using the cache where possible."""
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = dict_encoded.dictionary
        # The cache is much larger, so use it as the probe side and build the hash table on the batch.
        match_indices = pc.index_in(self._cached, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[match_indices[hits]] = hits
        misses = distinct.filter(cache_indices < 0)
        new_ids = self._ask_library(misses)
        cache_indices[cache_indices < 0] = len(self._cached) + np.arange(len(misses))
        use_counts = np.pad(self._uses, (0, len(misses)))
        use_counts[cache_indices] += np.bincount(dict_encoded.indices.to_numpy())

        self._cached, self._uses = pa.concat_arrays([self._cached, misses]), use_counts
        self._cached_ids = pa.concat_arrays([self._cached_ids, new_ids])
        ids = self._cached_ids.take(cache_indices).take(dict_encoded.indices)
        if self._cached.nbytes + self._cached_ids.nbytes > self._cache_bytes:
            self._forget_least_used()
        return ids

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token in a byte-level vocabulary, indexed by token id."""
        # Printable bytes map to themselves; the rest map to code points from U+0100 upwards.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
        vocabulary = self.library.get_vocab()
        raw = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            is_byte_level = all(char in char_to_byte for char in token)
            raw[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(raw, pa.binary())

    def _load(self, definition: str) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ask_library(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens, concatenating them for speed where that does not change the ids."""
        is_byte_level = isinstance(self.library.pre_tokenizer, ByteLevel)
        if not (self._cuts_words and is_byte_level and self.library.normalizer is None):
            return self._ask_apart(pre_tokens)
        mask = pc.match_substring_regex(pre_tokens.cast(pa.string()), _JOINABLE_PATTERN)
        mask = mask.to_numpy(zero_copy_only=False)
        joinable = pre_tokens.filter(mask)
        non_joinable = pre_tokens.filter(~mask)
        ids = pa.concat_arrays(
            [self._ask_joined(joinable), self._ask_apart(non_joinable)]
        )
        return ids.take(
            np.where(mask, np.cumsum(mask), len(joinable) + np.cumsum(~mask)) - 1
        )

    def _ask_joined(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode joinable pre-tokens as concatenated text, then split the ids by byte offset."""
        data, offsets = unpack(pre_tokens)
        texts = np.split(data, offsets[_PRE_TOKENS_PER_CALL:-1:_PRE_TOKENS_PER_CALL])
        encode = partial(self.library.encode_batch_fast, add_special_tokens=False)
        encoded = (encode([text.tobytes().decode()])[0].ids for text in texts)
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        decoded, token_offsets = unpack(self.token_bytes.take(ids))
        if not np.array_equal(decoded, data):
            return self._ask_apart(pre_tokens)
        return pack(ids, np.searchsorted(token_offsets, offsets))

    def _ask_apart(self, pre_tokens: pa.Array) -> pa.Array:
        words = pre_tokens.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [np.zeros(0, ID_TYPE)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _PRE_TOKENS_PER_CALL):
            batch = words[start : start + _PRE_TOKENS_PER_CALL]
            encoding = self.library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return pack(np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths)))

    def _forget_least_used(self) -> None:
        """Evict LFU entries down to 75% of capacity, and halve counts so stale entries age out."""
        sizes = np.diff(unpack(self._cached)[1] + unpack(self._cached_ids)[1]) + 8
        by_frequency = np.argsort(-self._uses, kind="stable")
        keep_idx = by_frequency[
            np.cumsum(sizes[by_frequency]) <= 0.75 * self._cache_bytes
        ]
        self._cached, self._cached_ids = self._cached.take(
            keep_idx
        ), self._cached_ids.take(keep_idx)
        self._uses = (self._uses[keep_idx] + 1) // 2


class SentencePieceTokenizer(WorkerTokenizer):
    """A :class:`WorkerTokenizer` for SentencePiece models, which prepend a space to every text.

    When a text is split into pre-tokens, only the first one gets this dummy prefix.
    """

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of ``texts`` and the per-text offsets."""
        if self._cuts_words:
            texts = pc.replace_substring(texts.cast(pa.string()), _PIECE_SPACE, " ")
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return super().split(texts)

    def _load(self, definition: bytes) -> SentencePieceProcessor:
        proto_override = _NO_LEADING_SPACE if self._cuts_words else b""
        return SentencePieceProcessor(model_proto=definition + proto_override)

    def _ask_library(self, pre_tokens: pa.Array) -> pa.Array:
        encoded = self.library.encode(
            pre_tokens.cast(pa.string()).to_pylist(), num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return pack(ids, lengths_to_offsets(list(map(len, encoded))))


_worker_tokenizers: dict[str, WorkerTokenizer] = {}


class SharedTokenizer:
    """A vocabulary that is read once and broadcast, so executors do not need the file.

    Files ending in ``.model`` are loaded as SentencePiece models, others as ``tokenizers`` JSON.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        if Path(path).suffix == ".model":
            self._worker_type = SentencePieceTokenizer
            definition = content
            model = SentencePieceProcessor(model_proto=content)
            self.largest_id = len(model) - 1
            self.cuts_words = _sentencepiece_can_split_at_word_ends(model)
            self.is_byte_level_bpe = False
        else:
            self._worker_type = WorkerTokenizer
            definition = content.decode()
            config = json.loads(definition)
            if config["model"].get("dropout"):
                raise ValueError(
                    f"{path} uses dropout, so its ids would differ from run to run"
                )
            self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
            self.cuts_words = _can_split_at_word_ends(config)
            self.is_byte_level_bpe = self.cuts_words and _is_plain_byte_level_bpe(
                config
            )
        self._digest = hashlib.sha256(content).hexdigest()
        self._definition = spark.sparkContext.broadcast(definition)

    def local(self) -> WorkerTokenizer:
        """Return this process's tokenizer, cached across tasks until a different one is loaded."""
        if self._digest not in _worker_tokenizers:
            _worker_tokenizers.clear()
            tokenizer = self._worker_type(self._definition.value, self.cuts_words)
            _worker_tokenizers[self._digest] = tokenizer
        return _worker_tokenizers[self._digest]

    def narrow_id_type(self, eos_id: int) -> np.dtype:
        """Return uint16 if it can hold every token id, otherwise uint32."""
        return np.dtype("<u2") if max(self.largest_id, eos_id) < 1 << 16 else ID_TYPE

    def encode_documents(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts``, append ``eos_id`` to each, and return the downcast ids and offsets."""
        ids, offsets = self.local().encode(texts)
        ids_with_eos = np.insert(
            ids.astype(self.narrow_id_type(eos_id)), offsets[1:], eos_id
        )
        return ids_with_eos, offsets + np.arange(len(offsets))


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find offsets of whitespace after a visible character or punctuation after an ASCII letter."""
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(_SPACES.encode())], byte_classes[list(_STOPS.encode())] = 1, 2
    positions = np.flatnonzero(data[1:] <= max((_SPACES + _STOPS).encode())) + 1
    byte_class = byte_classes[data[positions]]
    prev_byte = data[positions - 1]

    is_unicode_space_suffix = np.zeros((256, 256), bool)
    for space in _UNICODE_SPACES:
        is_unicode_space_suffix[tuple(space.encode()[-2:])] = True
    after_visible = (prev_byte > 0x20) & ~is_unicode_space_suffix[
        data[positions - 2], prev_byte
    ]
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    return positions[
        (byte_class == 1) & after_visible | (byte_class == 2) & after_letter
    ]


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _can_split_at_word_ends(config: dict) -> bool:
    """Return whether no token can span a word end. If false, texts must be encoded unsplit."""
    *splits, last = _component_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        last.get("type") == "ByteLevel"
        and not last["add_prefix_space"]
        and splits == ([] if last.get("use_regex", True) else [word_split])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _component_steps(config["normalizer"], "normalizers")
        )
        and not any(
            set(token["content"]) & set(_SPACES + _STOPS)
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and all(token["content"].isascii() for token in config["added_tokens"])
    )


def _sentencepiece_can_split_at_word_ends(model: SentencePieceProcessor) -> bool:
    """Check for a byte-fallback BPE with identity normalization and no piece spanning a word end."""
    ids = list(range(len(model)))
    pieces = pc.replace_substring(pa.array(model.id_to_piece(ids)), _PIECE_SPACE, " ")
    data, offsets = unpack(pieces)
    all_chars = "  " + "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    return (
        all(score.is_integer() for score in model.get_score(ids))
        and any(model.is_byte(ids))
        and bool(np.isin(_find_word_ends(data), offsets).all())
        and model.normalize(all_chars) == f" {all_chars}".replace(" ", _PIECE_SPACE)
    )
