"""Brute-force reference implementations of the operators over ``(doc_id, text)`` rows."""

import hashlib
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingles(text, length):
    tokens = words(lowercase_ascii(text))
    return frozenset(runs(tokens, min(length, len(tokens))) if tokens else ())


def similar_pairs(rows, length, threshold):
    shingle_sets = sorted(
        (doc_id, shingles(text, length)) for doc_id, text in rows if words(text)
    )
    min_similarity = Fraction(str(threshold))
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if 2 * min(len(x), len(y)) >= max(len(x), len(y))
        and (overlap := len(x & y)) * min_similarity.denominator
        >= (len(x) + len(y) - overlap) * min_similarity.numerator
    }


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def near_duplicates(rows, length, threshold):
    component_ids = find_components(
        [doc_id for doc_id, _ in rows], similar_pairs(rows, length, threshold)
    )
    return [
        (doc_id, len(shingles(text, length)), component_ids[doc_id])
        for doc_id, text in rows
    ]


def exact_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], sha256(content))
        for content, group in groups.items()
        for _, doc_id in group
    ]


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def contamination(rows, benchmark_items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        terms = extract_terms(text)
        for ngram in runs(terms, min(window, len(terms))) if terms else ():
            item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        terms = extract_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(runs(terms, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(terms)
        yield doc_id, len(terms), len(matched_positions), is_contaminated, sorted(
            map(str, matched_item_ids)
        )


def dedup_substrings_reference(rows, window=20):
    seen_ngrams = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        tokens, removed_positions = words(text), set()
        for start, ngram in enumerate(runs(tokens, window)):
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), deduped_text


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        prev_row, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def dedup_lines_reference(rows, max_edits):
    seen_lines = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for i, line in enumerate(lines):
            if words(line):
                candidates = (
                    other
                    for other in seen_lines
                    if abs(len(other) - len(line)) <= max_edits
                )
                if any(edit_distance(line, other) <= max_edits for other in candidates):
                    removed_indices.append(i)
                seen_lines.add(line)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, len(lines), removed_indices, (
            None if text is None else deduped_text
        )


def compute_source_targets(sizes, weights, volume, max_epochs):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets = {}
    while pending_sources := [
        name for name in sizes if name not in targets and weights[name] > 0
    ]:
        remaining_budget = volume * sum(sizes.values()) - sum(targets.values())
        rate = remaining_budget / sum(weights[name] for name in pending_sources)
        over_cap = [
            name
            for name in pending_sources
            if rate * weights[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            targets.update({name: rate * weights[name] for name in pending_sources})
        targets.update({name: max_epochs * sizes[name] for name in over_cap})
    return {name: float(targets.get(name, 0)) for name in sizes}
