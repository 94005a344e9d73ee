"""Where the tables lie that tests read."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
