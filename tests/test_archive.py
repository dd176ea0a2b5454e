"""Test writing and reading archive files. All messages are synthetic."""

import gzip
import json

from lakemirror.sources import archive
from tests.support.compare import collect_sorted_rows
from tests.support.messages import insert, make_messages_df


def test_writes_size_limited_gzip_files_and_also_reads_uncompressed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "MESSAGES_PER_FILE", 40)
    messages_df = make_messages_df(
        spark, *(insert(1, str(key)) for key in range(100))
    ).coalesce(1)
    archive.write_archive(messages_df, str(tmp_path / "new"))
    files = sorted(tmp_path.glob("new/*/*.json.gz"))
    contents = [gzip.decompress(file.read_bytes()) for file in files]
    assert [
        len(list(map(json.loads, content.splitlines()))) for content in contents
    ] == [40, 40, 20]
    assert 3 * sum(file.stat().st_size for file in files) < sum(map(len, contents))

    (tmp_path / "plain.json").write_bytes(b"".join(contents))
    replayed_df = archive.ArchiveTopic(str(tmp_path)).read(spark)
    assert collect_sorted_rows(replayed_df) == collect_sorted_rows(
        messages_df.union(messages_df)
    )
