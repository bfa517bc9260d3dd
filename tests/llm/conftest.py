"""The ``documents`` fixture for the tests of this folder."""

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))

from made_up_texts import documents

__all__ = ["documents"]
