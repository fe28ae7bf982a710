"""Test that tasks keep peak and retained memory low, since Spark reuses Python workers across operators."""

import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries, tally
from riskloom.llm.tokenizing import BatchEncoder
from tests.llm.support import corpus, generate_text
from tests.support import collect_sorted_tuples

# Shared setup for the scripts below, which run in a subprocess. Texts are synthetic random letters.
WORKER_SETUP_SCRIPT = """
import re
import tracemalloc
import numpy as np
import pandas
import pyarrow as pa
from riskloom.llm import queries, tally
from riskloom.llm.tokenizing import BatchEncoder

def megabytes():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) // 1024

def texts(n):
    letters = np.maximum(np.random.default_rng(0).integers(91, 123, (n, 2000), np.uint8), 96)
    return pa.array([row.tobytes().decode().replace("`", " ") for row in letters])
"""

MANY_TOKENIZERS_SCRIPT = """
definition, words, used = open(queries.default_tokenizer_file()).read(), texts(100), []
for _ in range(20):
    list(BatchEncoder(definition).encode([words]))
    used.append(megabytes())
print(min(used[-3:]) - min(used[3:6]))
"""

SINGLE_BATCH_SCRIPT = """
block = pa.record_batch({"doc_id": np.arange(3000), "text": texts(3000)})
tracemalloc.start()
tally._pack(tally._questions(block, 5, True, 100), tally._QUESTION, 1)
print(tracemalloc.get_traced_memory()[1] >> 20)
"""

MEMORY_FRAGMENTATION_SCRIPT = """
from riskloom.llm.memory import releasing_memory

@releasing_memory
def task(_):
    arrays = [np.ones(5000) for _ in range(2500)]
    yield arrays[::100]

before = megabytes()
kept = list(task([]))
print(megabytes() - before)
"""

requires_procfs = pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")


def measure_memory_mb(script: str) -> int:
    command = [sys.executable, "-c", WORKER_SETUP_SCRIPT + script]
    return int(
        subprocess.check_output(command, cwd=Path(__file__).parents[2], timeout=300)
    )


@requires_procfs
def test_repeated_tokenizer_loads_do_not_leak_memory():
    assert measure_memory_mb(MANY_TOKENIZERS_SCRIPT) < 15


@requires_procfs
def test_task_releases_freed_memory_to_os():
    assert measure_memory_mb(MEMORY_FRAGMENTATION_SCRIPT) < 20


def test_window_counting_has_bounded_peak_memory_per_block():
    assert measure_memory_mb(SINGLE_BATCH_SCRIPT) < 65


def test_each_block_is_processed_in_a_separate_group(spark, monkeypatch):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 500)
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    documents_df = corpus(
        spark, [generate_text(100, seed) for seed in range(40)]
    ).select("doc_id", "text")
    group_sizes_df = tally.map_shared_windows(
        documents_df,
        5,
        lambda documents, _: pa.table({"n": [len(documents["doc_id"])]}),
        "n long",
    )
    assert collect_sorted_tuples(group_sizes_df) == [(1,)] * 40
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_bytes
    )


def test_encoding_matches_full_text_when_distinct_words_exceed_chunk_size():
    tokenizer_json = Path(queries.default_tokenizer_file()).read_text()
    texts = [generate_text(40_000, seed, vocabulary=10**6) for seed in range(2)] + [""]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        ids.tolist()
        for ids in BatchEncoder(tokenizer_json).encode(
            [pa.array([text]) for text in texts]
        )
    ] == expected
