"""Path resolution for pretrained tokenizer files, which are read on the host submitting the job."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))
