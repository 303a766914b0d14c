"""Scale folders under TEST_DATA_DIR that the tests run over."""

import os


def available(*subs: str) -> list[str]:
    """The given sub-folders that exist under TEST_DATA_DIR (sf0.01 always, the odd copy when present)."""
    root = os.environ["TEST_DATA_DIR"]
    return [s for s in subs if os.path.isdir(os.path.join(root, s))]
