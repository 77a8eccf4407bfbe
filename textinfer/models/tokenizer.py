"""Tokenize text into subword ids, using a vocabulary table or a pretrained tokenizer file."""

import functools
from array import array
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.functions.tweets import normalize_tweet
from textinfer.models.batches import to_list_array, batch_udf, list_sizes, split_words
from textinfer.models.sharing import SharedHandle, share_files, share_table

UNKNOWN_PIECE = "<unk>"
WORD_END = "</w>"

# Emoji names are inlined into the query plan. Unicode has about 1,500 single-character emoji.
MAX_EMOJI_NAMES = 20_000

_CACHED_WORDS = 2**18
_MAX_CACHED_WORD_LENGTH = 32


@dataclass(frozen=True)
class SpecialTokenIds:
    """The ids of a vocabulary's special tokens."""

    begin: int = 0
    pad: int = 1
    end: int = 2
    unknown: int = 3


def collect_emoji_names(emoji_df: DataFrame) -> dict[str, str]:
    """Collect the emoji table to the driver as a mapping from emoji to name."""
    rows = emoji_df.take(MAX_EMOJI_NAMES + 1)
    if len(rows) > MAX_EMOJI_NAMES:
        raise ValueError(f"an emoji list has at most {MAX_EMOJI_NAMES} entries")
    return {row.emoji: row.emoji_name for row in rows}


class _WordIdCache(dict):
    """A bounded cache from each word to its token ids, packed as 32-bit integers."""

    def __init__(self, model: tokenizers.models.BPE) -> None:
        self.model = model

    def __missing__(self, word: str) -> bytes:
        ids = array("i", [token.id for token in self.model.tokenize(word)]).tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class BytePairEncoder:
    """Byte-pair encoding (Sennrich et al., 2016) built from a vocabulary table.

    A word's ids do not depend on its context, so only a batch's distinct words are tokenized.
    """

    def __init__(self, vocabulary: pa.Table) -> None:
        self.pieces = dict(
            zip(*vocabulary.select(["piece", "piece_index"]).to_pydict().values())
        )
        sort_keys = [("merge_rank", "ascending"), ("piece_index", "ascending")]
        pairs = (
            vocabulary.drop_null()
            .sort_by(sort_keys)
            .select(["left_piece", "right_piece"])
        )
        self.merges = list(dict.fromkeys(zip(*pairs.to_pydict().values())))

    @functools.cached_property
    def _word_ids(self) -> _WordIdCache:
        options = {"unk_token": UNKNOWN_PIECE, "end_of_word_suffix": WORD_END}
        return _WordIdCache(tokenizers.models.BPE(self.pieces, self.merges, **options))

    def __call__(self, texts: pa.Array, limit: int | None = None) -> pa.ListArray:
        # Every word has at least one id, so the first ``limit`` words cover the first ``limit`` ids.
        words = split_words(texts, limit)
        encoded_words = words.flatten().dictionary_encode()
        packed_ids = list(
            map(self._word_ids.__getitem__, encoded_words.dictionary.to_numpy(False))
        )
        flat_ids = np.frombuffer(b"".join(packed_ids), np.int32)
        lengths = np.fromiter(map(len, packed_ids), np.int32) // flat_ids.itemsize
        ids_per_word = to_list_array(flat_ids, lengths).take(encoded_words.indices)
        token_counts = np.diff(ids_per_word.offsets.take(words.offsets))
        return to_list_array(ids_per_word.flatten(), token_counts, texts.is_null())


class PretrainedTokenizerFile:
    """A tokenizer loaded from a Hugging Face ``tokenizer.json`` or a SentencePiece ``.model``."""

    def __init__(self, path: Path) -> None:
        if path.suffix == ".json":
            tokenizer = tokenizers.Tokenizer.from_file(str(path))
            tokenizer.no_truncation()
            tokenizer.no_padding()
            # Treat special tokens that appear literally in the input as ordinary text.
            tokenizer.encode_special_tokens = True
            self.encode = lambda text: tokenizer.encode(
                text, add_special_tokens=False
            ).ids
        else:
            import sentencepiece

            self.encode = sentencepiece.SentencePieceProcessor(
                model_file=str(path)
            ).encode

    def __call__(self, texts: pa.Array, limit: int | None = None) -> pa.ListArray:
        ids = [
            None if text is None else self.encode(text)[:limit]
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def to_tensors(
    tokenize: BytePairEncoder | PretrainedTokenizerFile,
    texts: pa.Array,
    special_ids: SpecialTokenIds,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build id and mask matrices with special tokens, truncated and right-padded to ``length``."""
    max_tokens = length - 2
    token_ids = tokenize(texts, max_tokens)
    token_counts = np.minimum(list_sizes(token_ids), max_tokens)[:, None]
    positions = np.arange(length)
    is_content = (positions >= 1) & (positions <= token_counts)
    source_indices = token_ids.offsets.to_numpy()[:-1, None] + positions - 1
    ids = np.where(positions == token_counts + 1, special_ids.end, special_ids.pad)
    ids[:, 0] = special_ids.begin
    ids[is_content] = token_ids.values.to_numpy()[source_indices[is_content]]
    return ids, positions <= token_counts + 1


@dataclass(frozen=True)
class Tokenizer:
    """Converts text to token ids, applying tweet normalization first if ``emoji_names`` is set."""

    splitter: SharedHandle
    emoji_names: Mapping[str, str] | None = None
    markers: SpecialTokenIds = SpecialTokenIds()

    @classmethod
    def from_table(
        cls, vocabulary: DataFrame, emoji_names: Mapping[str, str] | None = None
    ) -> "Tokenizer":
        return cls(share_table(vocabulary, BytePairEncoder), emoji_names)

    @classmethod
    def from_file(
        cls,
        spark: SparkSession,
        path: str,
        special_ids: SpecialTokenIds,
        emoji_names: Mapping[str, str] | None = None,
    ) -> "Tokenizer":
        return cls(
            share_files(spark, path, PretrainedTokenizerFile), emoji_names, special_ids
        )

    def plain(self) -> "Tokenizer":
        """Return a copy with the same vocabulary and tweet normalization disabled."""
        return replace(self, emoji_names=None)

    def prepared(self, text: str) -> Column:
        """Return the text column, with tweet normalization applied if enabled."""
        return F.expr(
            text
            if self.emoji_names is None
            else normalize_tweet(text, self.emoji_names)
        )

    def ids(self, text: str) -> Column:
        """Return all token ids of a text, without adding special tokens."""
        tokenizer_handle = self.splitter

        def subword_ids(texts: pa.Array) -> pa.Array:
            return tokenizer_handle.value(texts)

        return batch_udf(subword_ids, "array<int>")(self.prepared(text))

    def tensors(self, texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return id and mask matrices for the non-null preprocessed texts. Runs inside a task."""
        return to_tensors(self.splitter.value, texts.drop_null(), self.markers, length)
