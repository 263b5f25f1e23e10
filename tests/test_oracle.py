"""Spark jobs against reference SQL run by DuckDB over the same tables.

Each job in the list has a statement of its result in SQL beside its code;
DuckDB computes it from the stored tables with its own JSON functions, so
the comparison checks the Spark decoder and every operator on top of it.
"""

import pytest

from conftest import assert_same_rows, duck_rows, spark_rows
from fleetstream.plans import decoding, framing, movement, pipelines, state, status, streams

TOPIC = ["feed_messages"]
TOPIC_SNAP = ["feed_messages", "vehicle_snapshot"]
TOPIC_TICKS = ["feed_messages", "publish_ticks"]
ALL = ["feed_messages", "vehicle_snapshot", "publish_ticks"]
LINES = ["feed_lines"]

CASES = [
    (decoding.vehicle_events, decoding.VEHICLE_EVENTS_SQL, TOPIC),
    (decoding.vehicle_events_compat, decoding.VEHICLE_EVENTS_COMPAT_SQL, TOPIC),
    (decoding.union_events, decoding.UNION_EVENTS_SQL, TOPIC),
    (decoding.removal_tombstones, decoding.REMOVAL_TOMBSTONES_SQL, TOPIC),
    (decoding.parse_attributes, decoding.PARSE_ATTRIBUTES_SQL, TOPIC),
    (decoding.flatten_resource, decoding.FLATTEN_RESOURCE_SQL, TOPIC),
    (decoding.relationship_ids, decoding.RELATIONSHIP_IDS_SQL, TOPIC),
    (decoding.vehicle_coordinates, decoding.VEHICLE_COORDINATES_SQL, TOPIC),
    (decoding.dedup_messages, decoding.DEDUP_MESSAGES_SQL, TOPIC),
    (decoding.duplicate_deliveries, decoding.DUPLICATE_DELIVERIES_SQL, TOPIC),
    (decoding.event_kind_counts, decoding.EVENT_KIND_COUNTS_SQL, TOPIC),
    (decoding.late_messages, decoding.LATE_MESSAGES_SQL, TOPIC),
    (decoding.messages_per_key, decoding.MESSAGES_PER_KEY_SQL, TOPIC),
    (decoding.vehicle_report_counts, decoding.VEHICLE_REPORT_COUNTS_SQL, TOPIC),
    (decoding.topic_lag_per_partition, decoding.TOPIC_LAG_PER_PARTITION_SQL, TOPIC),
    (decoding.top_chatty_vehicles, decoding.TOP_CHATTY_VEHICLES_SQL, TOPIC),
    (decoding.malformed_message_quarantine, decoding.MALFORMED_MESSAGE_QUARANTINE_SQL, TOPIC),
    (decoding.position_validation, decoding.POSITION_VALIDATION_SQL, TOPIC),
    (status.status_window_counts, status.STATUS_WINDOW_COUNTS_SQL, TOPIC),
    (status.status_window_counts_compat, status.STATUS_WINDOW_COUNTS_COMPAT_SQL, TOPIC),
    (status.status_window_counts_by_route, status.STATUS_WINDOW_COUNTS_BY_ROUTE_SQL, TOPIC),
    (status.distinct_vehicles_per_status_window, status.DISTINCT_VEHICLES_PER_STATUS_WINDOW_SQL, TOPIC),
    (status.speed_stats_by_route_window, status.SPEED_STATS_BY_ROUTE_WINDOW_SQL, TOPIC),
    (status.closed_windows, status.CLOSED_WINDOWS_SQL, TOPIC),
    (status.latest_window, status.LATEST_WINDOW_SQL, TOPIC),
    (status.latest_window_counts, status.LATEST_WINDOW_COUNTS_SQL, TOPIC),
    (status.stats_at_ticks, status.STATS_AT_TICKS_SQL, TOPIC_TICKS),
    (status.latest_status_stats, status.LATEST_STATUS_STATS_SQL, TOPIC_TICKS),
    (status.board_history, status.BOARD_HISTORY_SQL, TOPIC_TICKS),
    (status.publish_status_board, status.PUBLISH_STATUS_BOARD_SQL, TOPIC_TICKS),
    (status.status_chart_series, status.STATUS_CHART_SERIES_SQL, TOPIC_TICKS),
    (status.board_mixed_windows, status.BOARD_MIXED_WINDOWS_SQL, TOPIC_TICKS),
    (status.status_change_feed, status.STATUS_CHANGE_FEED_SQL, TOPIC_TICKS),
    (state.latest_vehicles, state.LATEST_VEHICLES_SQL, TOPIC),
    (state.live_vehicles, state.LIVE_VEHICLES_SQL, TOPIC),
    (state.zombie_vehicles, state.ZOMBIE_VEHICLES_SQL, TOPIC),
    (state.snapshot_plus_changes, state.SNAPSHOT_PLUS_CHANGES_SQL, TOPIC_SNAP),
    (state.state_as_of, state.STATE_AS_OF_SQL, TOPIC_SNAP),
    (state.stale_vehicles, state.STALE_VEHICLES_SQL, TOPIC_SNAP),
    (state.state_compaction, state.STATE_COMPACTION_SQL, TOPIC_SNAP),
    (state.dropped_adds, state.DROPPED_ADDS_SQL, TOPIC_SNAP),
    (state.map_points, state.MAP_POINTS_SQL, TOPIC_SNAP),
    (state.reset_survivors, state.RESET_SURVIVORS_SQL, TOPIC_SNAP),
    (state.highlight_status, state.HIGHLIGHT_STATUS_SQL, TOPIC_SNAP),
    (state.route_status_counts, state.ROUTE_STATUS_COUNTS_SQL, TOPIC_SNAP),
    (state.position_grid_counts, state.POSITION_GRID_COUNTS_SQL, TOPIC_SNAP),
    (state.vehicle_change_feed, state.VEHICLE_CHANGE_FEED_SQL, TOPIC_SNAP),
    (framing.nonempty_feed_lines, framing.NONEMPTY_FEED_LINES_SQL, LINES),
    (framing.feed_carry_event, framing.FEED_CARRY_EVENT_SQL, LINES),
    (framing.feed_rejects, framing.FEED_REJECTS_SQL, LINES),
    (framing.feed_running_volume, framing.FEED_RUNNING_VOLUME_SQL, LINES),
    (framing.capture_volume, framing.CAPTURE_VOLUME_SQL, LINES),
    (movement.stop_dwell_times, movement.STOP_DWELL_TIMES_SQL, TOPIC),
    (movement.stop_headways, movement.STOP_HEADWAYS_SQL, TOPIC),
    (movement.stop_segments, movement.STOP_SEGMENTS_SQL, TOPIC),
    (movement.implausible_jumps, movement.IMPLAUSIBLE_JUMPS_SQL, TOPIC),
    (movement.vehicle_distance_travelled, movement.VEHICLE_DISTANCE_TRAVELLED_SQL, TOPIC),
    (movement.vehicle_tracks, movement.VEHICLE_TRACKS_SQL, TOPIC),
    (movement.stop_positions, movement.STOP_POSITIONS_SQL, TOPIC),
    (movement.route_status_transitions, movement.ROUTE_STATUS_TRANSITIONS_SQL, TOPIC),
    (pipelines.feed_to_dashboard, pipelines.FEED_TO_DASHBOARD_SQL, ALL),
    (streams.vehicle_events_table_stream, streams.VEHICLE_EVENTS_TABLE_STREAM_SQL, TOPIC),
    (streams.vehicle_upsert_stream, streams.VEHICLE_UPSERT_STREAM_SQL, TOPIC_SNAP),
    (streams.status_counts_stream, streams.STATUS_COUNTS_STREAM_SQL, TOPIC),
    (streams.relay_to_viewers, streams.RELAY_TO_VIEWERS_SQL, ALL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql, tables):
    d = request.getfixturevalue(folder)
    got = spark_rows(job(spark, d))
    want = duck_rows(sql, d, tables)
    assert_same_rows(got, want)
