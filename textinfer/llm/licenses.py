"""License detection by matching documents against license templates.

Templates are fingerprinted with winnowing (Schleimer et al., 2003) and stored in an inverted index.
Each document's fingerprints vote for candidate template offsets (diagonals), and a banded local
alignment runs only around those candidates. The scan requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from textinfer.llm.license_templates import TEMPLATES
from textinfer.llm.tables import Columns, add_struct_column
from textinfer.llm.words import (
    LETTER_OR_DIGIT,
    WordSpans,
    combine_hashes,
    concat_ranges,
    find_run_starts,
)
from textinfer.models.sharing import share_table

LICENSE_SCAN_SCHEMA = """license_ids array<string>,
    matches array<struct<license_id: string, coverage: double, start: bigint, end: bigint>>"""

NGRAM_WORDS = 2
WINNOW_WINDOW = 2
# Texts that share this many consecutive words are guaranteed to share a fingerprint.
GUARANTEED_WORDS = NGRAM_WORDS + WINNOW_WINDOW - 1

# Minimum fraction of a template's fingerprints that must vote for an offset to trigger alignment.
MIN_VOTE_FRACTION = 0.3
# Maximum distance of an alignment from its diagonal, as a fraction of the template length.
BAND_FRACTION = 0.25
# Templates up to this length must match every word, since one word can change the license or version.
STATEMENT_WORDS = 10

_MATCH, _MISS = 2, -1


def winnow(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the rightmost minimum-hash word n-gram in each window."""
    n_windows = len(word_hashes) - GUARANTEED_WORDS + 1
    if n_windows < 1:
        return np.empty(0, np.int64), word_hashes[:0]
    ngram_hashes = word_hashes
    for offset in range(1, NGRAM_WORDS):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], word_hashes[offset:])
    selected = window_starts = np.arange(n_windows)
    for offset in range(1, WINNOW_WINDOW):
        selected = np.where(
            ngram_hashes[offset : offset + n_windows] <= ngram_hashes[selected],
            window_starts + offset,
            selected,
        )
    selected = selected[find_run_starts(selected)]
    return selected, ngram_hashes[selected]


class Alignment(NamedTuple):
    """A local alignment over text words ``first:end``, with ``matched`` words matching the template."""

    score: int
    matched: int
    first: int
    end: int


def align(
    template: Sequence[int], text: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment with template word ``i`` within ``band`` of ``diagonal + i``.

    Uses banded Smith-Waterman, storing only cells with a positive score.
    """
    best = Alignment(0, 0, 0, 0)
    prev_row: dict[int, Alignment] = {}
    for i, word in enumerate(template):
        row: dict[int, Alignment] = {}
        for j in range(
            max(diagonal + i - band, 0), min(diagonal + i + band + 1, len(text))
        ):
            diagonal_cell = prev_row.get(j - 1)
            if word == text[j]:
                score, matched, start, _ = diagonal_cell or (0, 0, j, j)
                row[j] = Alignment(score + _MATCH, matched + 1, start, j + 1)
                best = max(best, row[j])
            elif predecessors := [
                cell
                for cell in (diagonal_cell, prev_row.get(j), row.get(j - 1))
                if cell
            ]:
                score, *rest = max(predecessors)
                if score + _MISS > 0:
                    row[j] = Alignment(score + _MISS, *rest)
        prev_row = row
    return best


class _Match(NamedTuple):
    document: int
    license_id: str
    score: int
    coverage: float
    first: int
    end: int


@dataclass(frozen=True)
class _TemplateIndex:
    """Inverted index from sorted fingerprints to template and position, plus template word hashes."""

    fingerprints: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    license_ids: list[str]
    words: list[np.ndarray]
    bands: np.ndarray
    min_votes: np.ndarray

    @classmethod
    def of(cls, templates: pa.Table) -> Self:
        words = WordSpans.of(
            templates["text"].combine_chunks(), LETTER_OR_DIGIT, lower=True
        )
        if not len(templates) or np.any(words.counts < GUARANTEED_WORDS):
            raise ValueError(
                f"need license templates, each of at least {GUARANTEED_WORDS} words"
            )
        word_hashes = np.split(words.hashes(), words.bounds[1:-1])
        positions, fingerprints = zip(*map(winnow, word_hashes))
        fingerprint_counts = np.array(
            [len(template_positions) for template_positions in positions]
        )
        sort_order = np.argsort(np.concatenate(fingerprints))
        return cls(
            np.concatenate(fingerprints)[sort_order],
            np.repeat(np.arange(len(fingerprint_counts)), fingerprint_counts)[
                sort_order
            ],
            np.concatenate(positions)[sort_order],
            templates["license_id"].to_pylist(),
            word_hashes,
            np.ceil(BAND_FRACTION * words.counts).astype(np.int64),
            np.ceil(MIN_VOTE_FRACTION * fingerprint_counts),
        )

    def candidates(
        self, words: WordSpans, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(document, template, diagonal)`` candidates with enough votes, one diagonal per band."""
        positions, fingerprints = winnow(word_hashes)
        hits = np.flatnonzero(pc.is_in(fingerprints, pa.array(self.fingerprints)))
        posting_starts = np.searchsorted(self.fingerprints, fingerprints[hits])
        posting_counts = (
            np.searchsorted(self.fingerprints, fingerprints[hits], side="right")
            - posting_starts
        )
        postings = concat_ranges(posting_starts, posting_counts)
        positions = np.repeat(positions[hits], posting_counts)
        template_ids = self.owners[postings]
        diagonals = positions - self.positions[postings]

        vote_keys = (template_ids << 40) + diagonals
        sort_order = np.argsort(vote_keys)
        vote_keys = vote_keys[sort_order]
        bands = self.bands[template_ids[sort_order]]
        band_votes = vote_keys.searchsorted(
            vote_keys + bands + 1
        ) - vote_keys.searchsorted(vote_keys - bands)
        accepted = sort_order[band_votes >= self.min_votes[template_ids[sort_order]]]
        documents = words.text_of(positions[accepted])
        candidates = np.column_stack(
            [documents, template_ids[accepted], diagonals[accepted]]
        )
        candidates, diagonal_votes = np.unique(candidates, axis=0, return_counts=True)
        covered = set()
        for document, template, diagonal in candidates[
            np.argsort(-diagonal_votes, stable=True)
        ].tolist():
            if (document, template, diagonal) not in covered:
                band_diagonals = range(
                    diagonal - self.bands[template], diagonal + self.bands[template] + 1
                )
                covered.update(
                    (document, template, neighbor) for neighbor in band_diagonals
                )
                yield document, template, diagonal

    def matches(self, words: WordSpans) -> Iterator[_Match]:
        word_hashes = words.hashes()
        for document, template, diagonal in self.candidates(words, word_hashes):
            template_words = self.words[template].tolist()
            band = int(self.bands[template])
            start = max(diagonal - band, int(words.bounds[document]))
            stop = min(
                diagonal + len(template_words) + band, words.bounds[document + 1]
            )
            alignment = align(
                template_words, word_hashes[start:stop].tolist(), diagonal - start, band
            )
            if alignment.matched < len(template_words) <= STATEMENT_WORDS:
                continue
            yield _Match(
                document,
                self.license_ids[template],
                alignment.score,
                alignment.matched / len(template_words),
                start + alignment.first,
                start + alignment.end,
            )


def _scan_slice(texts: pa.Array, index: _TemplateIndex, min_coverage: float) -> Columns:
    words = WordSpans.of(texts, LETTER_OR_DIGIT, lower=True)
    valid_matches = [
        match for match in index.matches(words) if match.coverage >= min_coverage
    ]
    is_covered = np.zeros(len(words), bool)
    selected = []
    for match in sorted(
        valid_matches, key=lambda m: (-m.score, -m.coverage, m.license_id, m.first)
    ):
        if not is_covered[match.first : match.end].any():
            is_covered[match.first : match.end] = True
            selected.append(match)
    selected.sort(key=lambda match: match.first)
    starts, ends = (
        np.array([(m.first, m.end) for m in selected], np.int64).reshape(-1, 2).T
    )
    matches_by_doc: list[list[tuple]] = [[] for _ in range(len(texts))]
    for match, *span in zip(selected, *words.character_spans(starts, ends)):
        matches_by_doc[match.document].append((match.license_id, match.coverage, *span))
    return [
        [sorted({match[0] for match in doc_matches}) for doc_matches in matches_by_doc],
        matches_by_doc,
    ]


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    *,
    text: str = "text",
    min_coverage: float = 0.8,
    output: str = "licenses",
) -> DataFrame:
    """Add a ``LICENSE_SCAN_SCHEMA`` struct column with the licenses detected in each text.

    ``templates`` has ``license_id`` and ``text`` columns and defaults to common open licenses.
    Matching ignores ASCII case, punctuation and line breaks. ``coverage`` is the fraction of template
    words matched in order; ``start`` and ``end`` are zero-based code point offsets, end exclusive.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then lowest
    license id. Templates of up to ``STATEMENT_WORDS`` words must match in full; for longer ones,
    coverage below 1 may indicate a related license that has no template.

    Null and empty texts have no matches, and templates with a null field are ignored. Each row is
    scanned independently and in full, and an existing ``output`` column is replaced.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    if templates is None:
        default_templates = pa.table(
            list(map(list, zip(*TEMPLATES))), ["license_id", "text"]
        )
        templates = docs.sparkSession.createDataFrame(default_templates)
    shared_index = share_table(
        templates.select("license_id", "text").dropna(), _TemplateIndex.of
    )

    def match_templates(texts: pa.Array) -> Columns:
        return _scan_slice(texts, shared_index.value, min_coverage)

    return add_struct_column(docs, text, output, match_templates, LICENSE_SCAN_SCHEMA)
