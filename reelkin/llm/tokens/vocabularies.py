"""Utilities for locating and reading tokenizer files."""

import os

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Vocabularies are broadcast, so larger files are rejected.
MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes. The file only needs to be accessible from the driver."""
    with open(path, "rb") as file:
        content = file.read(MAX_FILE_BYTES + 1)
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return content
