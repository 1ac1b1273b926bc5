"""Test canvas reports against hand-computed results on small inputs, including ties and boundary conditions."""

from datetime import datetime, timedelta

from tests.rows import make_placement
from wakeline.canvas import queries

BLACK, RED, WHITE = "#000000", "#FF0000", "#FFFFFF"


def at(time_str):
    return datetime.fromisoformat(f"2022-04-02 {time_str}")


def make_placements_with_gaps(user, gaps, color=BLACK, num_cells=1000):
    """Build placements starting at noon, separated by the given gaps in seconds."""
    timestamps = [
        at("12:00") + timedelta(seconds=sum(gaps[:count]))
        for count in range(len(gaps) + 1)
    ]
    return [
        make_placement(timestamp, user, color, i % num_cells)
        for i, timestamp in enumerate(timestamps)
    ]


def test_each_request_returns_a_result_or_error_status(report):
    rows = [
        make_placement(at("12:00"), color=RED, x=2),
        make_placement(at("12:30"), color=WHITE, x=1),
        make_placement(at("13:00")),
    ]
    noon = "2022-04-02 12"
    one_pm = "2022-04-02 13"
    two_pm = "2022-04-02 14"
    ranges = [
        (noon, one_pm, "both"),
        (noon, one_pm, "left"),
        (noon, one_pm, None),
        (one_pm, two_pm, "neither"),
    ]
    ranges += [(noon, "2022-04-02 24", "?"), (noon, noon, "?"), (noon, one_pm, "Left")]
    requests = [(request_id, *request) for request_id, request in enumerate(ranges)]
    assert report(
        queries.most_placed_per_request, placements=rows, range_requests=requests
    ) == [
        (0, "ok", 3, BLACK, "0,0"),
        (1, "ok", 2, RED, "1,0"),
        (2, "ok", 1, WHITE, "1,0"),
        (3, "ok", 0, None, None),
        (4, "bad_time", None, None, None),
        (5, "bad_order", None, None, None),
        (6, "bad_rule", None, None, None),
    ]


def test_hourly_engagement_and_cohort_retention(report):
    events = [
        ("12:00", 1),
        ("12:59:59.9", 1),
        ("12:30", None),
        ("14:00", None),
        ("14:10", 3),
    ]
    rows = [make_placement(at(time_str), user) for time_str, user in events] + [
        make_placement(None, 9)
    ]
    expected_hourly = [
        (at("12:00"), 3, 2, 2, 2),
        (at("13:00"), 0, 0, 0, 2),
        (at("14:00"), 2, 2, 1, 3),
    ]
    assert report(queries.hourly_engagement, placements=rows) == expected_hourly
    expected_cohorts = [
        (at("12:00"), 0, 2, 1),
        (at("12:00"), 2, 1, 0.5),
        (at("14:00"), 0, 1, 1),
    ]
    assert report(queries.cohort_retention, placements=rows) == expected_cohorts


def test_concurrent_sessions_include_first_and_last_minute(report):
    events = [("12:00:59", 1), ("12:02:00", 1), ("12:17:01", 1), ("12:01", None)]
    assert report(
        queries.concurrent_sessions,
        placements=[make_placement(at(time_str), user) for time_str, user in events],
    ) == [
        (at("12:00"), 1, 1),
        (at("12:01"), 2, 1),
        (at("12:02"), 1, 0),
        (at("12:17"), 1, 1),
    ]


def test_timelapse_frame_includes_only_strictly_earlier_changes(report):
    events = [
        ("12:10", BLACK),
        ("12:10", "#ff0000"),
        ("13:00", BLACK),
        ("14:10", RED),
        ("14:20", BLACK),
    ]
    rows = [make_placement(at(time_str), color=color) for time_str, color in events] + [
        make_placement(at("12:00"), color=WHITE, x=1)
    ]
    expected = [(at("13:00"), 0, 0, RED, WHITE), (at("14:00"), 0, 0, BLACK, RED)]
    assert report(queries.canvas_timelapse, placements=rows) == expected


def test_stage_opening_window_includes_ten_minute_boundary(report):
    rows = [
        make_placement(at("12:00"), 1, x=999),
        make_placement(at("12:10"), None, x=999),
        make_placement(at("12:10:00.1"), 3),
    ]
    rows += [
        make_placement(at("15:00"), x=1000, y=1000),
        make_placement(at("11:00"), x=2000),
        make_placement(None, x=1000),
    ]
    assert report(queries.stage_openings, placements=rows) == [
        (1, at("12:00"), 2, 2, 1),
        (3, at("15:00"), 1, 1, 1),
    ]


def test_heatmap_aggregates_tiles_at_three_zoom_levels(report):
    rows = [
        make_placement(None, 1, RED, 9),
        make_placement(None, None, BLACK),
        make_placement(None, 1, None, 10),
    ]
    assert report(
        queries.activity_heatmap, placements=[*rows, make_placement(None, x=-1)]
    ) == [
        (10, 0, 0, 2, 2, BLACK),
        (10, 1, 0, 1, 1, None),
        (100, 0, 0, 3, 2, BLACK),
        (1000, 0, 0, 3, 2, BLACK),
    ]


def test_pixel_lifetimes_omit_colors_that_lose_every_tiebreak(report):
    events = [
        ("12:00", BLACK),
        ("12:00", RED),
        ("12:00:10.9", RED),
        ("12:00:31.9", WHITE),
        ("12:00:31.9", WHITE),
    ]
    rows = [make_placement(at(time_str), color=color) for time_str, color in events]
    assert report(queries.pixel_lifetimes, placements=rows) == [
        (RED, 2, 0, 15.5, 15.5),
        (WHITE, 0, 1, None, None),
    ]


def test_contested_cells_break_ties_by_coordinates(report):
    histories = {
        (5, 0): [BLACK, RED, BLACK],
        (2, 1): [RED, "#ff0000", BLACK],
        (2, 0): [RED, BLACK],
        (0, 0): [RED, RED],
    }
    rows = [
        make_placement(at(f"12:0{minute}"), minute % 2, color, *cell)
        for cell, colors in histories.items()
        for minute, color in enumerate(colors)
    ]
    expected = [(1, 5, 0, 2, 3, 2), (2, 2, 0, 1, 2, 2), (3, 2, 1, 1, 3, 2)]
    assert report(queries.contested_cells, placements=rows) == expected


def test_rectangle_overwrites_include_edges_and_preceding_hour(report):
    rectangles = [
        (at("13:00"), 7, WHITE, corners, 1, 1)
        for corners in ("1,1,70,3", "1,1,70,3", "70,1,1,3")
    ]
    matched_rows = [make_placement(at("12:00"), 1, x=1, y=1)] * 2 + [
        make_placement(at("12:59"), None, x=70, y=3)
    ]
    unmatched_rows = [
        make_placement(at(time_str), x=x, y=1)
        for time_str, x in [("11:59:59.9", 1), ("13:00", 1), ("12:30", 71)]
    ]
    expected = [(at("13:00"), "1,1,70,3", 3, 2, 2), (at("13:00"), "70,1,1,3", 0, 0, 0)]
    assert (
        report(
            queries.rectangle_overwrites,
            placements=rectangles + matched_rows + unmatched_rows,
        )
        == expected
    )


def test_quality_report_counts_every_violation_type(report):
    noon = "2022-04-02 12:00:00 UTC"
    # Synthetic rows, deliberately corrupted for this test.
    rows = [
        (noon, "a", BLACK, "1999,0"),
        (noon, "", "#abcdef", "2000,0,5"),
        (noon[:-4], "a", "black", "3, 4"),
    ]
    rows += [(None, None, None, None), ("", "", "", "")]
    assert report(
        queries.placement_quality_report,
        placements_raw=rows,
        palette=[(BLACK, "black")],
    ) == [
        ("bad_color", 3, 5),
        ("bad_coordinate", 3, 5),
        ("bad_time", 3, 5),
        ("extra_tokens", 1, 5),
        ("no_user", 3, 5),
        ("off_canvas", 1, 5),
        ("repeated", 1, 5),
        ("unknown_color", 1, 5),
    ]
