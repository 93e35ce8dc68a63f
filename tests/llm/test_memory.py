import platform
import re
from pathlib import Path

import pytest

import corpus_pipeline
from arenamart.llm.tables import read_table
from arenamart.scratch import workspace

pytestmark = pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc's heap can be trimmed."
)

# Blocks this small are allocated on the malloc heap. Keeping every 100th block in use fragments the heap, so it
# cannot shrink without an explicit trim.
BLOCKS, BLOCK_BYTES = 4000, 100_000


def resident_bytes(pid: int | str = "self") -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_documents, corpus_pipeline.pack_sequences]
)
def test_model_building_stages_release_freed_memory(spark, small_dir, stage):
    docs = read_table(spark, small_dir, "documents")
    live_blocks = [b"x" * BLOCK_BYTES for _ in range(BLOCKS)][::100]
    rss_before = resident_bytes()
    stage(spark, docs, small_dir)
    assert rss_before - resident_bytes() > (BLOCKS - len(live_blocks)) * BLOCK_BYTES / 2


def test_materializing_table_releases_freed_jvm_native_memory(spark):
    jvm = spark.sparkContext._jvm
    unsafe = jvm.org.apache.spark.unsafe.Platform
    jvm_pid = int(jvm.java.io.File("/proc/self").getCanonicalFile().getName())
    with workspace(spark, "memory") as store:
        store(spark.range(1), "warm-up")
        blocks = [unsafe.allocateMemory(BLOCK_BYTES) for _ in range(BLOCKS)]
        for block in blocks:
            unsafe.setMemory(block, 1, BLOCK_BYTES)
        live_blocks = set(blocks[::100])
        for block in set(blocks) - live_blocks:
            unsafe.freeMemory(block)
        rss_before = resident_bytes(jvm_pid)
        store(spark.range(1), "numbers")
        released_bytes = rss_before - resident_bytes(jvm_pid)
    for block in live_blocks:
        unsafe.freeMemory(block)
    assert released_bytes > (BLOCKS - len(live_blocks)) * BLOCK_BYTES / 2
