"""Whole texts are handled in slices, so a worker stays small however many rows a batch holds."""

import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa

from lectern.llm import similar
from lectern.llm.segments import text_slices


def test_shingling_a_batch_takes_little_memory():
    draw = np.random.default_rng(5)
    texts = pa.array([" ".join(f"w{i}" for i in draw.integers(0, 9999, 400)) for _ in range(3000)])
    tracemalloc.start()
    for _, data, bounds in text_slices(texts):
        similar.shingle_sets(data, bounds, np.empty(0, np.uint64))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6


def test_memory_of_earlier_batches_is_given_back():
    # In a process of its own, as a worker has it: nothing else takes or frees memory there.
    script = """
import re
import pyarrow as pa
from lectern.llm.segments import text_slices

def taken():
    return int(re.search(r"Pss_Anon: +([0-9]+)", open("/proc/self/smaps_rollup").read())[1]) >> 10

def cut(texts):
    for _ in text_slices(texts):
        pass

cut(pa.array(["a text"]))
before = taken()
held = [pa.array(["word " * 20_000]) for _ in range(1500)]
most = taken()
del held
cut(pa.array(["a text"]))
print(most - before, taken() - before)
"""
    most, left = map(int, subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True).stdout.split())
    assert most > 100 and left < 30
