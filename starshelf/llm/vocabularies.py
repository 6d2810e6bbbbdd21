"""Loads tokenizer files. They are read on the driver and shipped to executors with the tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def read_vocabulary(file: str | Path) -> bytes:
    """Read a tokenizer file, resolving a relative path against ``$TOKENIZER_DIR`` if set."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return path.read_bytes()
