"""Tests for task helpers: rebatching by group and atomic writes that tolerate failed attempts."""

from itertools import pairwise

import pyarrow as pa
import pytest

from ordertrail.llm.files import open_reader, open_atomic_writer
from ordertrail.llm.workers import rebatch_by_group


@pytest.mark.parametrize("batch_size", [1, 2, 3, 100])
def test_rebatching_keeps_groups_intact_for_any_batch_size(batch_size):
    keys = [1, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = pa.table({"key": keys}).to_batches(batch_size)
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(iter(batches), ["key"])
        for start, end in pairwise(offsets)
    ]
    assert groups == [[1], [2] * 5, [3], [4, 4]]


def test_failed_and_speculative_attempts_leave_one_complete_file(tmp_path):
    dir_uri = tmp_path.as_uri()
    with pytest.raises(ConnectionError), open_atomic_writer(dir_uri, "part") as stream:
        stream.write(b"half")
        raise ConnectionError("the executor is lost")
    assert not list(tmp_path.glob("[!.]*"))

    with open_atomic_writer(dir_uri, "part") as straggler, open_atomic_writer(
        dir_uri, "part"
    ) as speculative:
        for stream in (straggler, speculative):
            stream.write(b"whole")
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["part"]
    assert open_reader(f"{dir_uri}/part").read() == b"whole"
