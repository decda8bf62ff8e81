from collections import Counter

from tests.support import (
    FATAL_PAYLOAD,
    Record,
    make_records,
    at,
    collect_multiset,
    mapping_to_multiset,
    make_fatal_records,
    make_df,
)
from windrow.maintenance import LateCorrections, Replay, WindowImport
from windrow.sources import schemas


def window_key(host: str) -> str:
    return f'{{"window_start":0,"window_end":180000,"key":"{host}"}}'


def test_import_applies_upserts_and_deletes_idempotently(spark, tmp_path):
    # Synthetic results; the last two are intentionally malformed.
    results = [
        (window_key(host), '{"count":1}') for host in ("kept", "updated", "deleted")
    ]
    results += [(window_key("updated").replace(",", ", "), '{"count":2}')]
    results += [(window_key("deleted"), None), (window_key("unknown"), None)]
    results += [(window_key("kept"), '{"count":"9"}'), ("stray", '{"count":9}')]
    archive = make_records(*[(0, key, value) for key, value in results])

    for num_records in (3, 8, 8, 3):
        importer = WindowImport(spark, str(tmp_path))
        imported_df = importer.load(make_df(spark, archive[:num_records]))
    assert sorted(
        collect_multiset(imported_df, "out_key", "count_value", "versions")
    ) == [
        ("kept", 1, 1),
        ("updated", 2, 2),
    ]
    validation_errors = collect_multiset(
        importer.quarantine.read(), "arrival_id", "defect"
    )
    assert validation_errors == mapping_to_multiset({6: "bad_value", 7: "bad_key"})


def test_corrections_add_late_records_once(spark, tmp_path):
    job = LateCorrections(
        make_df(spark, make_fatal_records(70, 400, 10)), str(tmp_path)
    )
    job.publish()
    assert collect_multiset(job.correct()) == mapping_to_multiset(
        {
            at(-120): (None, 1, "inserted"),
            at(-60): (1, 2, "updated"),
            at(0): (1, 2, "updated"),
            at(60): (1, 1, "unchanged"),
        }
    )
    corrected_rows = collect_multiset(job.table.read())
    assert collect_multiset(job.correct(), "change_kind") == {("unchanged",): 4}
    assert collect_multiset(job.table.read()) == corrected_rows


def test_replay_delivers_once_from_latest_committed_offset(spark, tmp_path):
    values_by_offset = {10: FATAL_PAYLOAD, 12: None, 15: FATAL_PAYLOAD}
    records = [
        Record(n, "logs", 0, n, n * 1000, None, value)
        for n, value in values_by_offset.items()
    ]
    commits_by_app = {
        "rewound": [(15, 1), (11, 2)],
        "tied": [(None, 1), (13, 1), (11, 1)],
        "a/b=cleared": [(15, 1), (None, 2)],
        "": [(99, 1)],
    }
    commits = [
        (app, "logs", 0, *commit)
        for app in commits_by_app
        for commit in commits_by_app[app]
    ]
    commits = make_df(
        spark,
        [*commits, ("007", "other", 0, 5, 1)],
        schemas.TABLE_SCHEMAS["offset_commits"],
    )

    backlog_df = Replay(spark, str(tmp_path)).deliver(make_df(spark, records), commits)
    assert collect_multiset(
        backlog_df.drop("topic", "partition_id")
    ) == mapping_to_multiset(
        {
            "rewound": (11, 2, 1, 12),
            "tied": (13, 1, 1, 15),
            "a/b=cleared": (None, 3, 2, 10),
            "": (99, 0, 0, None),
            "007": (None, 3, 2, 10),
        }
    )
    second_replay = Replay(spark, str(tmp_path))
    assert collect_multiset(
        second_replay.deliver(make_df(spark, records), commits), "pending"
    ) == {(0,): 5}
    delivery_counts = Counter(
        row.app_name for row in second_replay.deliveries.read().collect()
    )
    assert delivery_counts == {"rewound": 2, "tied": 1, "a/b=cleared": 3, "007": 3}
