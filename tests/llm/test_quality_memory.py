"""Test that memory is released after training the quality classifier."""

import subprocess
import sys
from pathlib import Path

import pytest

# Trains on synthetic random text and prints the memory retained afterwards, in MB.
TRAINING_SCRIPT = """
import re
import numpy as np
import pandas
import pyarrow as pa
from riskloom.llm import quality
from riskloom.llm.labelled import Sample

def megabytes():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) // 1024

def sample(*_):
    letters = np.random.default_rng(0).integers(96, 123, (3000, 2000), np.uint8)
    texts = pa.array([row.tobytes().decode().replace("`", " ") for row in letters])
    return Sample(texts, np.arange(3000) % 2, np.array([1500, 1500]))

quality.labelled_sample = sample
before = megabytes()
model = quality.fit_quality(None, None, epochs=1)
print(megabytes() - before)
"""


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_training_releases_temporary_memory():
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", TRAINING_SCRIPT],
        cwd=Path(__file__).parents[2],
        timeout=300,
    )
    assert int(retained_mb) < 60
