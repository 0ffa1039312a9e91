"""Where the test tables live: the folder named by TEST_DATA_DIR (holding sf0.001, sf0.01, sf0.1, odd)."""

from __future__ import annotations

import os
from pathlib import Path


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
