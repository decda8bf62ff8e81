import json

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, samples
from tests.support import Record, collect_multiset, make_df, make_records_from_values
from windrow.sources import schemas
from windrow.sources.archive import stream_archive, write_archive
from windrow.sources.batches import BatchFolder
from windrow.sources.tables import stream_topic
from windrow.streaming.relays import Copy


def test_batch_append_is_idempotent_and_keeps_first_write(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    folder.append(spark.range(2), 7)
    assert folder.append(spark.range(5), 7).count() == 2
    assert sorted(collect_multiset(BatchFolder(spark, str(tmp_path)).read())) == [
        (0, 7),
        (1, 7),
    ]


@pytest.mark.parametrize("diverted_below", [0, 2, 4])
def test_splitting_batch_between_two_folders_is_idempotent(
    spark, tmp_path, diverted_below
):
    main_output, side_output = (
        BatchFolder(spark, str(tmp_path / name)) for name in ("main", "other")
    )
    for batch_df in (spark.range(4), spark.range(-1, 9)):
        stored_dfs = main_output.append_except(
            batch_df, 7, batch_df.id < diverted_below, side_output
        )
        assert [df.count() for df in stored_dfs] == [4 - diverted_below, diverted_below]
    assert spark.read.parquet(side_output.path).columns == ["id", "batch"]


def test_downstream_job_can_consume_upstream_output(spark, topic, locations):
    lines = samples.lines(50)
    topic.add_in_parts(lines, 2)
    upstream_job = Copy(spark, locations, name="first").run(topic.stream())
    downstream_job = Copy(spark, locations, name="second").run(
        stream_topic(spark, upstream_job.topic.path)
    )
    assert collect_multiset(downstream_job.result()) == collect_multiset(
        make_df(spark, lines)
    )


def test_archive_is_lossless_and_replayed_exactly_once(spark, tmp_path, locations):
    edge_case_record = Record(
        2**63 - 1, "", 0, 2**53 + 1, -1, '\u2028\x85"\\', "\ufeff\ud7ff"
    )
    records = [*samples.lines(), edge_case_record]
    archive_dir = tmp_path / "archive"
    for batch in (records[:200], records[200:]):
        write_archive(make_df(spark, batch), str(archive_dir))
        job = Copy(spark, locations).run(stream_archive(spark, str(archive_dir)))
    assert collect_multiset(job.result(), *schemas.RECORD_COLUMNS) == collect_multiset(
        make_df(spark, records)
    )

    partition_by_id = {
        json.loads(line)["arrival_id"]: path.parent.name
        for path in archive_dir.glob("*/part-*")
        for line in path.read_bytes().splitlines()
    }
    assert partition_by_id == {
        r.arrival_id: f"ts_date={brute_force.utc_date(r.ms)}" for r in records
    }


def test_replay_fails_on_corrupt_archive(spark, tmp_path, locations):
    write_archive(
        make_df(spark, make_records_from_values(["a"])), str(tmp_path / "archive")
    )
    # Write an intentionally truncated JSON line.
    (tmp_path / "archive/ts_date=2024-03-30/cut.json").write_text('{"arrival_id":1,')
    with pytest.raises(StreamingQueryException):
        Copy(spark, locations).run(stream_archive(spark, str(tmp_path / "archive")))
