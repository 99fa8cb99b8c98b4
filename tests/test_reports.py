"""Tests for reports, using small fact tables with results that can be verified by hand."""

from playmart.analytics import audience, licensing
from playmart.schemas import SONGPLAYS
from tests.helpers import (
    DAY_MS,
    NOON_MS,
    millis_to_datetime,
    create_df,
    make_play,
    collect_sorted_rows,
)


def make_songplay(user_id: int, offset_ms: int, **overrides) -> dict:
    return (
        make_play(
            user_id=user_id,
            start_time=millis_to_datetime(NOON_MS + offset_ms),
            level="paid",
        )
        | overrides
    )


def test_heavy_user_skews_pro_rata_but_not_user_centric_shares(spark):
    facts = [make_songplay(1, n, artist="Loop") for n in range(8)] + [
        make_songplay(2, 0),
        make_songplay(2, 0),
        make_songplay(2, 1),
    ]
    facts += [
        make_songplay(3, 0, level="free"),
        make_songplay(4, 0, artist=None),
        make_songplay(0, 0),
    ]
    shares_df = licensing.compute_royalty_shares(
        create_df(spark, SONGPLAYS.schema, facts)
    ).drop("month")
    assert collect_sorted_rows(shares_df) == [
        ("Band", 2, 1, 0.2, 0.5),
        ("Loop", 8, 1, 0.8, 0.5),
    ]


def test_user_growth_reconciles_week_over_week(spark):
    active_weeks_by_user = {1: [0, 1, 2, 2], 2: [0, 2], 3: [1], 4: [0, 5]}
    facts = [
        make_songplay(user_id, week * 7 * DAY_MS)
        for user_id, weeks in active_weeks_by_user.items()
        for week in weeks
    ]
    growth_rows = collect_sorted_rows(
        audience.compute_user_growth(create_df(spark, SONGPLAYS.schema, facts))
    )
    counts = [row[1:] for row in growth_rows]
    assert counts[:3] == [(3, 3, 0, 0, 0), (2, 1, 1, 0, 2), (2, 0, 1, 1, 1)]
    assert counts[3:] == [(0, 0, 0, 0, 2), (1, 0, 0, 1, 0)]
