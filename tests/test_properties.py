"""Property tests on generated records (all made up for the test): the
curated load equals a plain-Python newest-version rule, whatever the row
order and partition count."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dailyvitals.operators.curate import curated_days
from tests.days import BASE_TIME, day_logs, kinds, record

DATES = ["2024-01-01", "2024-01-02", " 2024-01-03", "2024-02-30", None, "2024/01/04"]


@st.composite
def record_sets(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for log_id in range(1, n + 1):
        rows.append(record(
            log_id,
            draw(st.sampled_from([1, 2, 3, None])),
            draw(st.sampled_from(DATES)),
            received_at=BASE_TIME + dt.timedelta(minutes=draw(st.integers(0, 5))),
            steps=draw(st.one_of(st.none(), st.integers(0, 20000))),
        ))
    repeats = draw(st.lists(st.sampled_from(rows), max_size=5))
    return rows + repeats, draw(st.integers(min_value=1, max_value=5))


def expected(rows):
    best = {}
    for r in rows:
        log_id, user, date, steps, received = r[0], r[2], r[3], r[4], r[-1]
        text = (date or "").strip(" \t")
        try:
            day = dt.date.fromisoformat(text) if len(text) == 10 and text[4] == "-" else None
        except ValueError:
            day = None
        if user is None or day is None:
            continue
        key = (user, day)
        if key not in best or (received, log_id) > best[key][:2]:
            best[key] = (received, log_id, steps)
    return {k: (v[1], v[2]) for k, v in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(record_sets())
def test_curated_load_is_the_newest_valid_version(spark, generated):
    rows, partitions = generated
    df = day_logs(spark, rows[::-1]).repartition(partitions)
    got = {(r.user_id, r.metric_date): (r.log_id, r.steps) for r in curated_days(df, kinds(spark)).collect()}
    assert got == expected(rows)
