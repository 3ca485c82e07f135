"""Workers hand back what a task has freed."""

from __future__ import annotations

from tillroll.llm.memory import return_freed_memory


def _resident_mb() -> int:
    with open("/proc/self/status", encoding="ascii") as f:
        return next(int(line.split()[1]) for line in f if line.startswith("VmRSS:")) // 1024


def test_freed_memory_between_kept_objects_is_returned():
    blocks = [bytes(2000) for _ in range(100_000)]
    kept = blocks[::1000]
    del blocks
    before = _resident_mb()
    return_freed_memory()
    assert len(kept) == 100
    assert before - _resident_mb() > 100
