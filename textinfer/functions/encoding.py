"""Expressions that truncate and pad subword ids to a model's fixed input length."""

from textinfer.functions.sql import let, record


def truncate_ids(ids: str, max_length: int, bos_id: int | None, eos_id: int) -> str:
    """Right-truncate ``ids`` and add the special tokens, which count towards ``max_length``."""
    prefix = [] if bos_id is None else [f"array({bos_id})"]
    max_tokens = max_length - len(prefix) - 1
    if max_tokens < 0:
        raise ValueError(f"a window of {max_length} has no room for the markers")
    return f"concat({', '.join([*prefix, f'slice({ids}, 1, {max_tokens})', f'array({eos_id})'])})"


def pad_and_mask(ids: str, max_length: int, pad_id: int) -> str:
    """Return a struct of ``input_ids`` and ``attention_mask``, both right-padded.

    The mask is derived from the sequence length, so ``pad_id`` may also be a regular token id.
    """
    num_tokens = "array_size(kept)"
    pad_length = f"{max_length} - array_size(kept)"
    tensors = {
        "input_ids": f"concat(kept, array_repeat({pad_id}, {pad_length}))",
        "attention_mask": f"concat(array_repeat(1, {num_tokens}), array_repeat(0, {pad_length}))",
    }
    return let("kept", ids, record(tensors))
