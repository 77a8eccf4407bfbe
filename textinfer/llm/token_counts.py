"""Count greedy longest-match word pieces in linear time, without materializing the tokens.

Uses the LinMaxMatch automaton (Song et al., 2021): a vocabulary trie in which each node stores how
many pieces to emit when the next byte does not match, and a failure link to resume matching from.
"""

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from textinfer.llm.tables import Columns, add_struct_column
from textinfer.llm.words import WordSpans, sizes_to_offsets
from textinfer.models.sharing import share_table
from textinfer.partitioning import MEGABYTE
from textinfer.sources import files

TOKEN_COUNTS_SCHEMA = "n_words bigint, n_tokens bigint, n_unknown bigint"

WORD_START = b" "
UNKNOWN_STATE = 0

_ROOT, _DEAD_END = 0, -1

# Each distinct word is matched only once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 8 * MEGABYTE


def read_vocabulary(spark: SparkSession, path: str) -> list[bytes]:
    """Read the pieces of a vocabulary file, with word-initial pieces prefixed by ``WORD_START``.

    Supports a SentencePiece ``.model``, a ``.tiktoken`` rank file, or a WordPiece ``.txt``
    list in which ``##`` marks continuation pieces.
    """
    content = files.read_bytes(spark, path)
    match Path(path).suffix:
        case ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            return [
                model.id_to_piece(i).encode().replace("▁".encode(), WORD_START)
                for i in range(len(model))
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
            ]
        case ".tiktoken":
            return [
                base64.b64decode(line.split()[0])
                for line in content.splitlines()
                if line
            ]
        case ".txt":
            return [
                p[2:] if p.startswith(b"##") else WORD_START + p
                for p in content.split()
            ]
    raise ValueError(f"{path} is not a .model, .tiktoken or .txt vocabulary")


class PieceCounter:
    """A vocabulary trie with a failure link and a failure pop count for each node."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._children: list[dict[int, int]] = [{}]
        terminal_nodes = {self._add(piece) for piece in pieces}
        self._links = [_DEAD_END] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                failure = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._inherited(parent, byte)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def _add(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _inherited(self, parent: int, byte: int) -> tuple[int, int]:
        """Derive a non-terminal node's failure link and pop count from its parent's failure chain."""
        node = self._links[parent]
        pops = self._pops[parent]
        while node != _DEAD_END and byte not in self._children[node]:
            node, pops = self._links[node], pops + self._pops[node]
        return (
            (_DEAD_END, 0) if node == _DEAD_END else (self._children[node][byte], pops)
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or ``UNKNOWN_STATE`` if greedy matching fails."""
        children = self._children
        links = self._links
        pops = self._pops
        node, n_pieces = _ROOT, 0
        for byte in WORD_START + word:
            while (child := children[node].get(byte)) is None:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == _DEAD_END:
                    return UNKNOWN_STATE
            node = child
        while node > _ROOT:
            node, n_pieces = links[node], n_pieces + pops[node]
        return n_pieces if node == _ROOT else UNKNOWN_STATE


def _count_slice(texts: pa.Array, counter: PieceCounter) -> Columns:
    words = WordSpans.of(texts)
    encoded = words.to_arrow().dictionary_encode()
    dictionary_counts = np.fromiter(
        map(counter.count, encoded.dictionary.to_pylist()), np.int32
    )
    piece_counts = dictionary_counts[encoded.indices.to_numpy()]
    n_known, n_unknown = (
        np.diff(sizes_to_offsets(n)[words.bounds])
        for n in (piece_counts, piece_counts == UNKNOWN_STATE)
    )
    return [words.counts, n_known + n_unknown, n_unknown]


def count_tokens(
    docs: DataFrame,
    pieces: Iterable[bytes],
    *,
    text: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Add a struct column with each text's word, token and unknown-word counts.

    ``pieces`` must be in the format returned by ``read_vocabulary``. Texts are split on ASCII
    whitespace, and each word is tokenized by greedy longest match. A word that cannot be fully
    matched counts as one unknown token. Words may be of any length. Null and empty texts have zero
    counts, rows are counted independently, and an existing ``output`` column is replaced.
    """
    vocabulary = pa.table({"piece": pa.array(pieces, pa.binary())})
    counter = share_table(
        docs.sparkSession.createDataFrame(vocabulary),
        lambda table: PieceCounter(table["piece"].to_pylist()),
    )

    def count_pieces(texts: pa.Array) -> Columns:
        return _count_slice(texts, counter.value)

    return add_struct_column(
        docs, text, output, count_pieces, TOKEN_COUNTS_SCHEMA, _SLICE_BYTES
    )
