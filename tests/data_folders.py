"""Folders of the test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    """A data-set folder under the test-data root; ``odd`` sits beside the scale folders."""
    root = data_root()
    for candidate in (root / name, root.parent / name):
        if candidate.is_dir():
            return str(candidate)
    pytest.skip(f"data set {name} not available under {root}")
