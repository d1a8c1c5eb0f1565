"""Physical plans: scans read only the needed columns with pushed filters, no
Cartesian products, Python only where the rule needs it."""

import re

import pytest

from meetinghouse.operators.media import append_event_photos
from meetinghouse.plans import events, media, members, registrations


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_board_prunes_and_pushes_filters(spark, root):
    plan = _plan(events.event_board(spark, root))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,upcoming)" in plan
    reg_scan = [line for line in plan.splitlines() if "registrations.parquet" in line or
                "ReadSchema: struct<event_id:bigint>" in line]
    assert any("ReadSchema: struct<event_id:bigint>" in line for line in reg_scan)


@pytest.mark.parametrize("job", [
    events.event_board, events.event_availability, registrations.registrations_by_event,
    registrations.duplicate_bookings, members.member_profiles, members.member_directory,
    media.albums_by_day, media.article_feed,
    
])
def test_no_cartesian_products_or_python(spark, root, job):
    plan = _plan(job(spark, root))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_python_only_for_unicode_names(spark, root):
    plan = _plan(media.safe_media_names(spark, root))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def _final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_nested_lists_are_sorted_in_chunks_first(spark, root):
    plan = _final_plan(registrations.registrations_by_event(spark, root))
    chunk_aggs = [line for line in plan.splitlines()
                  if "ObjectHashAggregate" in line and "__chunk" in line.split("functions=")[0]]
    assert chunk_aggs, "bookings are first grouped per (event, chunk of ids)"


def test_album_rule_limits_rows_before_the_shuffle(spark, root):
    plan = _final_plan(media.album_first_images(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_photos_of_one_event_are_sorted_in_many_tasks(spark, root):
    tables = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("club_events", "photo_uploads"))
    assert re.search(r"hashpartitioning\(event_id#\d+L?, __chunk#", _plan(append_event_photos(*tables).outcomes))
