"""Naive row-at-a-time reference implementations used to verify the optimized models."""

import html
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import regex

from textinfer.sources.tables import table_path

TOPICS = ["Technology", "Environment", "Politics", "Entertainment", "Health & Wellness"]

# POSIX mode returns each pattern's longest match rather than the first that succeeds.
_TOKEN_PATTERNS = [
    regex.compile(pattern, regex.POSIX)
    for pattern in (
        r"([hH][tT][tT][pP][sS]?://|[wW]{3}\.).*",
        r"[A-Za-z0-9][A-Za-z0-9._+-]*@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[@#][\p{L}\p{N}_]+",
        r"[:;=]-?[()DPp]|<3",
        r"\p{L}+(['-]\p{L}+)+",
        r"[0-9]+([.,:/-][0-9]+)+",
        r"[\p{L}\p{N}_]+",
        r"\.+",
        r".",
    )
]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def terms(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", ascii_lower(text))


def clipped_f1(left: list, right: list) -> float:
    return 2 * (Counter(left) & Counter(right)).total() / max(len(left) + len(right), 1)


def lcs_length(left: list, right: list) -> int:
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            best = max(lengths[i, j + 1], lengths[i + 1, j])
            lengths[i + 1, j + 1] = lengths[i, j] + 1 if a == b else best
    return int(lengths[-1, -1])


def tokenize(text: str) -> list[str]:
    text = text.translate({0x2019: "'", 0x2026: "..."})
    text = regex.sub(
        "&(lt|gt|quot|#39|amp);", lambda entity: html.unescape(entity[0]), text
    )
    tokens = []
    for remaining in text.split():
        while remaining:
            tokens.append(
                next(
                    match[0]
                    for pattern in _TOKEN_PATTERNS
                    if (match := pattern.match(remaining))
                )
            )
            remaining = remaining[len(tokens[-1]) :]
    return tokens


def extractive_summary(
    document: str, min_words: int = 20, max_words: int = 40, window: int | None = 512
):
    words = document.split()[:window]
    word_counts = Counter(map(ascii_lower, words))
    sentences = [[]]
    for word in words:
        sentences[-1].append(word)
        if word[-1] in ".!?":
            sentences.append([])
    scores = {
        i: Fraction(
            sum(word_counts[ascii_lower(word)] for word in sentence), len(sentence)
        )
        for i, sentence in enumerate(sentences)
        if sentence
    }
    selected = []
    for i in sorted(scores, key=lambda i: -scores[i]):
        if sum(len(sentences[j]) for j in selected) < min_words:
            selected.append(i)
    return " ".join(
        [word for i in sorted(selected) for word in sentences[i]][:max_words]
    )


def reference_tanh_gelu(values) -> np.ndarray:
    return np.array([t * (1 + math.erf(t / math.sqrt(2))) / 2 for t in np.tanh(values)])


class ReferenceTopicModel:
    """Reference implementation of the topic model. Expects normalized text."""

    def __init__(self, data_dir: str, model_uri: str) -> None:
        vocabulary = read_rows(data_dir, "vocab_pieces")
        self.index = {row["piece"]: row["piece_index"] for row in vocabulary}
        self.ranks = {
            (r["left_piece"], r["right_piece"]): r["merge_rank"] for r in vocabulary
        }

        def load_tensor(name: str) -> np.ndarray:
            filters = [("model_uri", "=", model_uri), ("tensor", "=", name)]
            rows = pq.read_table(table_path(data_dir, "model_weights"), filters=filters)
            return np.stack(rows.sort_by("row_index")["weights"].to_numpy()).astype(
                float
            )

        self.token = load_tensor("token")
        self.dense = load_tensor("dense")
        self.bias = load_tensor("bias")[0]

    def word_ids(self, word: str) -> list[int]:
        pieces = [*word[:-1], word[-1] + "</w>"]
        while merge_candidates := [
            pair for pair in zip(pieces, pieces[1:]) if pair in self.ranks
        ]:
            best_pair = min(merge_candidates, key=self.ranks.get)
            i = 0
            while i < len(pieces):
                if tuple(pieces[i : i + 2]) == best_pair:
                    pieces[i : i + 2] = ["".join(best_pair)]
                i += 1
        return [self.index.get(piece, 3) for piece in pieces]

    def ids(self, text: str) -> list[int]:
        return [token_id for word in text.split() for token_id in self.word_ids(word)]

    def vector(self, ids: list[int], mask: list[int]) -> np.ndarray:
        unmasked_ids = [
            token_id for token_id, mask_value in zip(ids, mask) if mask_value
        ]
        hidden_state = self.token[ids[0]] + self.token[unmasked_ids].mean(axis=0)
        return reference_tanh_gelu(self.dense @ hidden_state + self.bias)

    def text_vector(self, text: str) -> np.ndarray:
        ids = [0, *self.ids(text)[:62], 2]
        return self.vector(ids, [1] * len(ids))

    def scores(self, text: str) -> list[float]:
        return (1 / (1 + np.exp(-self.text_vector(text)[[0, 4, 2, 3, 5]]))).tolist()
