"""Path resolution for tokenizer files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer file's path on the driver. Its contents ship to executors with the tasks."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir, name)
