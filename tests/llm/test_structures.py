"""The data structures that run inside tasks, against their definitions."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import edited, generate_words
from textinfer.llm.cuckoo import CuckooFilter
from textinfer.llm.fm_index import FmIndex, WaveletTree, build_suffix_array
from textinfer.llm.parity_sketch import (
    BAND_BITS,
    BAND_LIMITS,
    JaccardSimilarity,
    symmetric_difference_lower_bound,
)
from textinfer.llm.recompression import select_anchors
from textinfer.llm.repeats import RepeatedKeyCache
from textinfer.llm.words import LETTER_OR_DIGIT, WordSpans, mix, concat_ranges

examples = settings(max_examples=150, deadline=None, derandomize=True)
symbol_arrays = st.lists(st.integers(1, 4), max_size=200).map(
    lambda text: np.array([*text, 0], np.int32)
)


@examples
@given(st.lists(st.none() | st.text("ab Z.\t\n\x00é🙂 ", max_size=40), min_size=1))
def test_words_and_their_spans_follow_the_patterns(texts):
    words = WordSpans.of(pa.array(texts, pa.string()))
    expected = [(text, word) for text in texts for word in brute_force.words(text)]
    assert words.to_arrow().to_pylist() == [word.encode() for _, word in expected]
    assert len(set(words.hashes())) == len({word for _, word in expected})
    places = np.arange(len(words))
    for (text, word), start, end in zip(
        expected, *words.character_spans(places, places + 1)
    ):
        assert text[start:end] == word
    terms = WordSpans.of(pa.array(texts, pa.string()), LETTER_OR_DIGIT, lower=True)
    assert terms.counts.tolist() == [
        len(brute_force.extract_terms(text)) for text in texts
    ]


def test_every_byte_of_a_long_word_changes_its_hash():
    variants = ["a" * place + "b" + "a" * (99 - place) for place in range(100)]
    assert len(set(WordSpans.of(pa.array(variants)).hashes())) == 100


@examples
@given(symbol_arrays)
def test_suffixes_are_sorted(text):
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:].tolist()
    )


@examples
@given(symbol_arrays)
def test_wavelet_ranks_count_earlier_symbols(text):
    tree = WaveletTree(text)
    places = np.arange(len(text))
    expected = [int((text[:place] == text[place]).sum()) for place in places]
    assert tree.rank(text, places).tolist() == expected
    assert [part.tolist() for part in tree.symbols_and_ranks(places)] == [
        text.tolist(),
        expected,
    ]


@examples
@given(symbol_arrays, st.integers(0, 200), st.integers(1, 6), st.integers(1, 9))
def test_the_index_locates_every_occurrence(text, start, length, sample_every):
    phrase = text[start % len(text) :][:length][::-1]
    index = FmIndex(text, sample_every)
    rows, counts = index.search(phrase, np.array([0]), np.array([len(phrase)]))
    runs = brute_force.runs(text.tolist(), len(phrase))
    if 0 not in phrase:
        expected = [place for place, run in enumerate(runs) if run == tuple(phrase)]
        assert sorted(index.locate(concat_ranges(rows, counts))) == expected


def make_digests(first: int, count: int) -> list[bytes]:
    return [
        hashlib.sha256(str(number).encode()).digest()
        for number in range(first, first + count)
    ]


def test_a_cuckoo_filter_forgets_only_what_is_removed():
    table = CuckooFilter(bytes(CuckooFilter.holding(make_digests(0, 8000))))
    for digest in make_digests(0, 4000):
        table.remove(digest)
    assert all(digest in table for digest in make_digests(4000, 4000))
    assert (
        sum(
            digest in table
            for digest in make_digests(0, 4000) + make_digests(8000, 20_000)
        )
        < 10
    )
    with pytest.raises(KeyError):
        CuckooFilter.holding([]).remove(make_digests(0, 1)[0])


def test_a_cuckoo_filter_overflows_only_when_nearly_full():
    table = CuckooFilter(bytes(2 * 4096))
    assert 0.9 * 4096 < [table.add(digest) for digest in make_digests(0, 4097)].index(
        False
    )


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10"])
def test_sketches_bound_the_difference_and_similar_sets_share_keys(threshold):
    measure = JaccardSimilarity(2, Fraction(threshold))
    draw = random.Random(threshold)
    for seed in range(300):
        first = generate_words(seed, draw.randrange(2, 150))
        second = edited(first, seed, draw.randrange(4))[
            draw.randrange(len(first) // 3 + 1) :
        ]
        texts = [" ".join(first), " ".join(second)]
        a, b = (brute_force.shingles(text, 2) for text in texts)
        sets = measure.hashed_sets(pa.array(texts))
        assert sets.sizes.tolist() == [len(a), len(b)]
        sketches = sets.sketch(np.arange(2), np.array([9, 9]))[0].reshape(2, 9)
        assert symmetric_difference_lower_bound(sketches[0], sketches[1:])[0] <= len(
            a ^ b
        )
        if a != b and Fraction(len(a & b), len(a | b)) >= measure.threshold:
            keys, owners = measure.keys(sets)
            band = np.searchsorted(BAND_LIMITS, sets.sizes.min())
            shared = np.intersect1d(keys[owners == 0], keys[owners == 1])
            assert (shared % (1 << BAND_BITS) == band).sum() > measure.spare_keys[band]


@pytest.mark.parametrize("window", [1, 2, 5, 20, 50])
@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
def test_equal_windows_choose_the_same_key_in_any_surroundings(window, vocabulary):
    draw = np.random.default_rng(window * vocabulary)
    passages = [draw.integers(vocabulary, size=window + 9) for _ in range(12)]
    passages += [np.tile(passage[:3], window + 3) for passage in passages[:4]]
    key_of = {}
    for _ in range(40):
        text = np.concatenate(
            [passages[i][draw.integers(9) :] for i in draw.integers(16, size=4)]
        )
        chosen, keys = select_anchors(mix(text.astype(np.uint64)), window)
        windows = brute_force.runs(text.tolist(), window)
        assert len(set(zip(windows, chosen))) == len(windows)
        for words, symbol in zip(windows, chosen):
            assert key_of.setdefault(words, keys[symbol]) == keys[symbol]


def test_few_symbols_stand_for_all_windows():
    chosen, _ = select_anchors(mix(np.arange(20_000, dtype=np.uint64)), 20)
    assert len(set(chosen)) < 20_000 / 5


def test_a_task_sends_a_busy_key_to_its_meeting_place_once():
    memory, salts = RepeatedKeyCache(), []
    for number, keys in enumerate([[7, 10, 7], [11, 7], [7, 7, 12], []]):
        batch = pa.record_batch({"doc_id": [number]})
        for key, salt, repeated in zip(
            *memory.salted(np.array(keys, np.uint64), batch)
        ):
            assert repeated == (key == 7) and (repeated or salt == 0)
            salts += [salt] * int(repeated)
    assert salts.count(0) == 1 and len(set(salts)) == 4
