import random

from pyspark.sql.types import StructType

from strongroom.operators import anomalies, landing_audit
from strongroom.operators.staging import stage_for
from strongroom.queries.definitions import sql_definition
from strongroom.queries.landing import landing_anomaly_scores
from tests.support import (
    COLOUR_SATELLITE,
    RECORD_SCHEMA,
    assert_matches_sql,
    assert_rows_equal,
    day,
    collect_rows,
    table,
)

LANDING_SCHEMA = (
    "doc string, filename string, file_row_seq bigint, ldts timestamp_ntz, "
    "visible_at timestamp_ntz, rsrc string"
)


def make_landing_table(*files):
    """Build a landing DataFrame from ``(filename, load_day, visible_day, [(row_seq, document), ...])`` tuples."""
    rows = [
        (document, filename, row_seq, day(load_day), day(visible_day), "SHOP")
        for filename, load_day, visible_day, records in files
        for row_seq, document in records
    ]
    return table(LANDING_SCHEMA, rows)


def test_file_audit_counts_duplicates_and_gaps():
    audit = landing_audit.audit_files(
        make_landing_table(("a", 1, 2, [(2, ""), (2, ""), (5, ""), (0, "")]))
    )
    assert_rows_equal(audit, [("a", day(1), day(2), 4, 1, 3, False)])


def test_late_files_match_brute_force():
    rng = random.Random(4)
    file_times = [
        (load_day := rng.randrange(20), load_day + rng.randrange(4)) for _ in range(120)
    ]
    landing_df = make_landing_table(
        *((str(n), *times, [(1, "")]) for n, times in enumerate(file_times))
    )
    audit = landing_audit.audit_files(landing_df).select("filename", "is_late")
    late_flags = [
        any(other[0] > times[0] and other[1] < times[1] for other in file_times)
        for times in file_times
    ]
    assert_rows_equal(
        audit, [(str(n), is_late) for n, is_late in enumerate(late_flags)]
    )


def test_only_files_with_identical_content_are_redeliveries():
    content = [(1, "x"), (2, None)]
    landing_df = make_landing_table(
        ("original", 1, 9, content),
        ("tied", 1, 1, content),
        ("a repeated", 2, 2, content * 2),
        ("reordered", 3, 3, [(2, "x"), (1, None)]),
        ("blank for null", 3, 3, [(1, "x"), (2, "")]),
        ("part", 3, 3, content[:1]),
    )
    expected = [
        ("tied", day(1), "original", day(1), 2),
        ("a repeated", day(2), "original", day(1), 2),
    ]
    assert_rows_equal(
        landing_audit.find_redelivered_files(landing_df, ["doc"]), expected
    )


def test_json_violations_report_each_invalid_field_once():
    # Synthetic test data, including the invalid documents.
    documents = [
        '{"K": "x", "T": "abc"}',
        '{"K": null, "T": "😀😀"}',
        "[{}]",
        None,
        '{"K": 1e30}',
    ]
    landing_df = make_landing_table(("a", 1, 1, list(enumerate(documents)) * 2))
    schema = StructType.fromDDL("k bigint, t string")
    violations = landing_audit.find_json_violations(landing_df, "doc", schema, {"t": 2})
    assert_rows_equal(
        violations.select("file_row_seq", "field_name", "fault"),
        [
            (0, "K", "bad_number"),
            (0, "T", "too_long"),
            (2, "doc", "not_an_object"),
            (3, "doc", "not_an_object"),
            (4, "K", "bad_number"),
        ],
    )


def test_json_profile_lists_top_level_members_by_type():
    values = {"string": '"7"', "number": "1e3", "boolean": "true", "null": "null"}
    values |= {"array": "[1]", "object": '{"inner": 1}'}
    # Synthetic test data: the last three documents are malformed or are not JSON objects.
    documents = [f'{{"K": {value}}}' for value in values.values()]
    documents += ['{"k": 1, "k": 2.5}', "{}", '{"K": 1', '[{"K": 1}]', None]
    profile = landing_audit.profile_json_members(
        make_landing_table(("a", 1, 1, enumerate(documents))), "doc", ["K"]
    )
    assert_rows_equal(
        profile.select("member_name", "json_type", "row_count", "is_mapped"),
        [
            *(("K", json_type, 1, True) for json_type in values),
            ("k", "number", 1, False),
        ],
    )


def test_injected_anomalies_are_flagged_with_expected_signal():
    rng, item_keys, rows = random.Random(1), iter(range(10**6)), []

    def add_file(filename, source, row_count, null_rate=0.05, change_count=3):
        for n in range(row_count):
            colour = None if rng.random() < null_rate else f"{filename} {n}"
            item = -n if n < change_count else next(item_keys)
            rows.append((item, 1, colour, day(len(rows)), source, filename))

    for n in range(30):
        add_file(f"usual {n}", "SHOP", rng.randint(80, 120))
        add_file(f"small {n}", "DESK", rng.randint(4, 6), change_count=0)
    add_file("size", "SHOP", 5, change_count=0)
    add_file("null_rate", "SHOP", 100, null_rate=0.8)
    add_file("change_rate", "SHOP", 100)
    rows += [
        (0, 1, f"again {n}", day(len(rows)), "SHOP", "change_rate") for n in range(30)
    ]

    staged_df = stage_for(
        table(f"{RECORD_SCHEMA}, filename string", rows), [COLOUR_SATELLITE]
    )
    file_profiles = anomalies.profile_files(staged_df, COLOUR_SATELLITE)
    baselines = anomalies.compute_baselines(file_profiles, ["rsrc"])
    flagged_files = anomalies.score_files(file_profiles, baselines, ["rsrc"]).where(
        "is_anomalous"
    )
    injected = ["size", "null_rate", "change_rate"]
    assert_rows_equal(
        flagged_files.select("filename", "main_signal"),
        zip(injected, injected, strict=True),
    )

    shop_baselines = baselines.where("rsrc = 'SHOP'")
    unknown_source_scores = anomalies.score_files(
        file_profiles.where("rsrc = 'DESK'"), shop_baselines, ["rsrc"]
    )
    assert set(
        collect_rows(unknown_source_scores, "anomaly_score", "is_anomalous")
    ) == {(None, True)}


def test_every_ingested_file_has_anomaly_score(spark, data_root):
    folder = data_root / "sf0.01"
    scores = landing_anomaly_scores(spark, str(folder)).where("anomaly_score >= 0")
    expected_sql = f"""
        SELECT feed, rsrc, filename, count(*) AS row_count
        FROM ({sql_definition("landed_rows")}) GROUP BY ALL
    """
    assert_matches_sql(
        scores.select("feed", "rsrc", "filename", "row_count"), expected_sql, folder
    )
