"""Jobs compared with SQL statements of their results, run by DuckDB."""

import datetime

import pytest

from scrubline.plans import expected, jobs
from tests.conftest import duck_rows, multiset, rows_of

TABLES = ["patient_records", "patient_messages", "postcode_lookups", "schema_fields", "transform_steps", "api_responses"]

CASES = [
    (jobs.batch_deidentify_records, expected.DEIDENTIFIED_RECORDS_SQL),
    (jobs.apply_transforms, expected.TRANSFORMED_RECORDS_SQL),
    (jobs.require_fields, expected.COMPLETE_RECORDS_SQL),
    (jobs.rollup_values, expected.RECORDS_WITH_REGION_SQL),
    (jobs.mask_constant, expected.MASKED_RECORDS_SQL),
    (jobs.keep_first_section, expected.CUT_POSTCODE_RECORDS_SQL),
    (jobs.write_json_records, expected.ALL_RECORDS_SQL),
    (jobs.append_stream_records, expected.ALL_RECORDS_SQL),
    (jobs.preview_records, expected.FIRST_TWENTY_RECORDS_SQL),
    (jobs.filter_locations_job, expected.ENGLAND_WALES_LOCATIONS_SQL),
    (jobs.load_declared_schema, expected.DECLARED_FIELDS_SQL),
    (jobs.rollup_lookup_table, expected.ROLLUP_MEMBERS_SQL),
    (jobs.failed_api_fetches, expected.FAILED_FETCHES_SQL),
    (jobs.late_message_report, expected.LATE_MESSAGES_SQL),
]


def _plain(row):
    out = []
    for v in row:
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if isinstance(v, (bytes, bytearray, memoryview)):
            v = bytes(v)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = multiset(_plain(r) for r in rows_of(job(spark, folder)))
    want = multiset(_plain(r) for r in duck_rows(folder, sql, TABLES))
    assert got == want


@pytest.mark.parametrize("job, sql", [(jobs.read_topic, expected.ALL_MESSAGES_SQL)])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_message_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = multiset(_plain(r) for r in rows_of(job(spark, folder)))
    want = multiset(_plain(r) for r in duck_rows(folder, sql, TABLES))
    assert got == want
