"""Boundary tests for time-based reports, with hand-computed expected results."""

from blotter.plans.closures.lifecycle import open_case_backlog, time_to_close
from blotter.plans.timing.patterns import daily_incident_spikes
from tests.compare import assert_same_rows, collect_rows
from tests.tables import after_start, incident, source_time, update


def test_count_equal_to_threshold_is_not_a_spike(spark, data_folder):
    def make_incidents(day, area, count):
        return [
            incident(area=area, date_occ=source_time(after_start(days=day)))
        ] * count

    # Two incidents every other day give a mean and standard deviation of 1, so the threshold is 4.
    baseline = [
        row
        for day in range(0, 28, 2)
        for area in (1, 2)
        for row in make_incidents(day, area, 2)
    ]
    data_dir = data_folder(
        incidents_new=baseline + make_incidents(28, 1, 4) + make_incidents(28, 2, 5)
    )
    spikes = daily_incident_spikes(spark, data_dir)
    assert collect_rows(spikes) == [(2, after_start(days=28).date(), 5, 1.0, 1.0)]


def test_case_can_close_on_report_date_but_not_before(spark, data_folder):
    data_dir = data_folder(
        incidents_old=[
            incident(n, date_rptd=source_time(after_start(hours=9))) for n in range(4)
        ],
        case_updates=[
            update(1, 0, after_start(hours=1)),
            update(2, 1, after_start(seconds=-1)),
            update(3, 1, after_start(days=40)),
            update(4, 2, after_start(days=2), withdrawn=True),
        ],
    )
    assert_same_rows(
        time_to_close(spark, data_dir), [(1, 0, 4, 1, 0.75), (1, 40, 3, 1, 0.5)]
    )
    backlog = open_case_backlog(spark, data_dir, first_year=2020, last_year=2020)
    monthly_counts = [row[2:] for row in sorted(collect_rows(backlog))]
    assert monthly_counts == [(0, 0, 0)] * 2 + [(4, 2, 2), (0, 1, 1)] + [(0, 0, 1)] * 8
