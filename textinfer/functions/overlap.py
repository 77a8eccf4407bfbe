"""Overlap metrics for two term lists, based on ROUGE (Lin, 2004)."""

from textinfer.functions.sql import let


def f1(matches: str, left_size: str, right_size: str) -> str:
    """Return the harmonic mean of precision and recall, or 0 if both lists are empty."""
    total = f"({left_size} + {right_size})"
    return f"if({total} = 0, 0D, 2D * {matches} / {total})"


def unigram_f1(left: str, right: str) -> str:
    """Return the F1 of two term lists, clipping each term's matches to the lower of its counts."""
    sizes = "array_size(ours)", "array_size(theirs)"
    left_count = "array_size(ours) - array_size(array_remove(ours, term))"
    right_count = "array_size(theirs) - array_size(array_remove(theirs, term))"
    matches = f"""aggregate(array_intersect(ours, theirs), 0,
                            (total, term) -> total + least({left_count}, {right_count}))"""
    return f"zip_with(array({left}), array({right}), (ours, theirs) -> {f1(matches, *sizes)})[0]"


def bigrams(terms: str) -> str:
    """Return each pair of adjacent terms as a space-separated string."""
    next_terms = "slice(singles, 2, array_size(singles))"
    pairs = (
        f"transform({next_terms}, (term, place) -> concat(singles[place], ' ', term))"
    )
    return let("singles", terms, pairs)


def bigram_f1(left: str, right: str) -> str:
    """Return ``unigram_f1`` computed over the bigrams of both term lists."""
    return unigram_f1(bigrams(left), bigrams(right))
