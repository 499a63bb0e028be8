"""Python workers stay small between tasks."""

import sys
from pathlib import Path

import pytest

from pitchwise.llm.common import freeing_memory


def resident_mb() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 >> 20


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_memory_of_a_finished_task_goes_back_to_the_system():
    kept = []

    def run(batches):
        for batch in batches:
            held = [bytes(600) for _ in range(300_000)]
            kept.append(bytes(600))  # lies behind the others, so that they are not at the end of the heap
            yield len(held) + batch

    before = resident_mb()
    assert list(freeing_memory(run)(iter([1, 2]))) == [300_001, 300_002]
    assert resident_mb() < before + 60
