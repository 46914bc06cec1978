"""Locate and read the vocabulary files of published tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(filename: str, directory: str | None = None) -> str:
    """Read a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Operators broadcast the returned text, so executors do not need a copy of the file.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, filename).read_text(encoding="utf-8")
