"""Test that compaction rewrites files without changing rows and yields to a concurrent sync."""

import pytest
from lakemirror.lake.compaction import (
    BOUNDED_SIZE_TARGET,
    FileTarget,
    compact,
    tidy_lake,
)
from lakemirror.lake.table import FILE
from tests.support.compare import collect_sorted_rows
from tests.support.messages import delete, insert, update


def count_rows_per_file(table, partition):
    partition_df = table.read(table.files({(partition,)}), located=True)
    return [
        count
        for (count,) in collect_sorted_rows(partition_df.groupBy(FILE).count(), "count")
    ]


def test_size_limits_override_target_file_count():
    target = FileTarget(count=16, min_bytes=10, max_bytes=100)
    assert [target.files_for(size) for size in (5, 35, 1000, 5000)] == [1, 3, 16, 50]
    assert BOUNDED_SIZE_TARGET.files_for(1 << 40) >= 1000
    with pytest.raises(ValueError):
        FileTarget(count=0)
