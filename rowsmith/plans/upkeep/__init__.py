"""Table maintenance: data layout, file compaction and teardown."""
