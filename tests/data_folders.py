"""Where the shared test tables lie."""

import os


def data_dir(name: str) -> str:
    """A folder of the shared test tables: sf0.001, sf0.01, sf0.1 or odd."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)
