import pytest


@pytest.fixture(params=["usual limits", "tiny limits"])
def either_scale(request, monkeypatch):
    """Run a test with the default limits, then with low ones so a small corpus exercises every large-input code path."""
    tiny_limits = {
        "operators.joins.MAX_BROADCAST_BYTES": -1,
        "llm.exchange.CHUNK_BYTES": 12_000,
        "llm.exchange.FAN_OUT": 4,
        "llm.jaccard_join.BLOCK_SHINGLES": 4000,
        "llm.jaccard_join._INDEX_BLOCK_BITS": 3,
        "llm.jaccard_join._SLAB_TOKENS": 16,
        "llm.substring_dedup.PAGE_WINDOWS": 5,
        "llm.substring_dedup.SHARD_PAGES": 100,
        "llm.substring_dedup.LANE_BYTES": 3000,
        "llm.substring_dedup.MAX_BROADCAST_BYTES": -1,
        "llm.positional_index.SEGMENT_BYTES": 3000,
        "llm.positional_index.TEST_BLOCK_BYTES": 400,
        "llm.positional_index.SLAB_CANDIDATES": 50,
        "llm.neighbours.CELL_BYTES": 12_000,
        "llm.neighbours.LEAF_POINTS": 8,
        "llm.neighbours.TASK_QUERIES": 20,
        "llm.neighbours._SLAB_POINTS": 8,
        "llm.toxicity.SHARD_BYTES": 150_000,
    }
    for name, value in tiny_limits.items() if request.param == "tiny limits" else ():
        monkeypatch.setattr(f"ampatlas.{name}", value)
    return request.param
