"""Tokenizer file lookup. Files are read once and shipped with tasks, so executors need no copy."""

import os
from pathlib import Path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Resolve a relative `name` against `folder`, which defaults to the TOKENIZER_DIR env var."""
    return (
        Path(name)
        if os.path.isabs(name)
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
