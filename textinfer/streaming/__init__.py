"""Streaming inference. Models are pinned at query start, and late data is never dropped."""
