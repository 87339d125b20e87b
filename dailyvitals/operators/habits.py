"""Habits over the weeks: what follows what, and who lives alike."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

LABELS = ("sleep_band", "activity_band", "steps_band")
# Longest pattern, in labels over all its stages, and the least share of people.
PATTERN_LABELS = 3
LEAST_SHARE = 0.3
# Between the labels of a week; no label holds a line break.
SEPARATOR = "\n"

HABITS = ("avg_steps", "avg_sleep", "workouts_per_week")
GROUPS = 5
# People are put into cells of about an eighth of a standard deviation, wider
# far out, before groups are sought. That bounds what the search is given.
CELLS_PER_UNIT = 8
RESTARTS = 40


@lru_cache(maxsize=None)
def _stages_of(week: str) -> list[tuple[str, int]]:
    """Every set of labels that a week holds, as text, and its size."""
    labels = week.split(SEPARATOR)
    return [(" + ".join(held), size) for size in range(1, len(labels) + 1) for held in combinations(labels, size)]


def followed_patterns(weeks: list[str]) -> list[tuple[str, ...]]:
    """All patterns that a person with these weeks, in order, goes through.

    Whether a person follows a pattern depends only on the first week with its
    first stage, the last week with its last, and a week in between.
    """
    first: dict[tuple[str, int], int] = {}
    last: dict[tuple[str, int], int] = {}
    held: dict[str, list[int]] = {}
    for at, week in enumerate(weeks):
        for stage in _stages_of(week):
            first.setdefault(stage, at)
            last[stage] = at
            if stage[1] == 1:
                held.setdefault(stage[0], []).append(at)
    followed: list[tuple[str, ...]] = [(stage,) for stage, _ in first]
    for (opening, size), begun in first.items():
        followed += [(opening, end) for (end, more), at in last.items() if at > begun and size + more <= PATTERN_LABELS]
        if size > 1:
            continue
        for middle, places in held.items():
            later = bisect_right(places, begun)
            if later < len(places):
                followed += [(opening, middle, end) for end in held if held[end][-1] > places[later]]
    return followed


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        people = Counter(chain.from_iterable(map(followed_patterns, batch.column("weeks").to_pylist())))
        yield pa.RecordBatch.from_pydict({
            "pattern": pa.array([" -> ".join(stages) for stages in people], pa.string()),
            "stages": pa.array(map(len, people), pa.int32()),
            "people": pa.array(people.values(), pa.int64()),
        })


def habit_sequences(weekly_labels: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sequences of habit bands that at least ``least_share`` of people go
    through, of up to three labels in one to three stages.

    A person's weeks meet in one short row. Its patterns, over a thousand, are
    counted where they are found, so none of them is sorted or shuffled.
    """
    week = F.concat_ws(SEPARATOR, F.array_sort(F.array(*LABELS))).alias("held")
    weeks = weekly_labels.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("week_start", week)))["held"].alias("weeks")
    )
    everyone = weekly_labels.select(F.count_distinct("user_id")).scalar()
    return (
        weeks.select("weeks").mapInArrow(_count_patterns, "pattern string, stages int, people long")
        .groupBy("pattern", "stages").agg(F.sum("people").alias("people"))
        .withColumn("share", F.col("people") / everyone)
        .where(F.col("share") >= least_share)
    )


def weekly_habits(weekly: DataFrame) -> DataFrame:
    """Per person, the means of the weekly figures, for those who have all."""
    means = weekly.groupBy("user_id").agg(*[F.avg(habit).alias(habit) for habit in HABITS])
    for habit in HABITS:
        means = means.where(F.abs(habit) < float("inf"))
    return means


def _rescaled(people: DataFrame, scale: Row) -> list:
    """The habits with mean 0 and standard deviation 1 over all people, or 0 if
    all are equal."""
    return [
        (F.col(habit) - scale[f"mean_{habit}"]) / scale[f"spread_{habit}"] if scale[f"spread_{habit}"] else F.lit(0.0)
        for habit in HABITS
    ]


def _centres(points: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """Centres of the best of many weighted k-means runs."""
    random = np.random.default_rng(1)
    best, least = points[:1], np.inf
    for _ in range(RESTARTS):
        # Starting points far from each other, drawn by squared distance.
        centres = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < min(groups, len(points)):
            near = ((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1) * weights
            if not near.sum():
                break
            centres = np.vstack([centres, points[random.choice(len(points), p=near / near.sum())]])
        cost = np.inf
        while True:
            distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
            group = distances.argmin(axis=1)
            now = float((distances[np.arange(len(points)), group] * weights).sum())
            if not now < cost * (1 - 1e-9):
                break
            cost = now
            for number in np.unique(group):
                own = group == number
                centres[number] = np.average(points[own], axis=0, weights=weights[own])
        if cost < least * (1 - 1e-9):
            best, least = centres, cost
    return best[np.lexsort(best.T[::-1])]


def member_groups(people: DataFrame, groups: int = GROUPS) -> DataFrame:
    """People with similar weekly habits in ``groups`` groups, numbered by
    rising steps.

    ``people`` comes from :func:`weekly_habits` and is read several times, so
    it should be stored. Spark gathers people into cells of similar habits; only
    the cells' means and sizes go to the search for the groups' centres, and
    everyone then joins the nearest. The cells' sums are exact, so a rerun
    finds the same groups.
    """
    figures = [F.count(F.lit(1)).alias("people")]
    for habit in HABITS:
        figures += [F.avg(habit).alias(f"mean_{habit}"), F.stddev_pop(habit).alias(f"spread_{habit}")]
    scale = people.agg(*figures).first()
    if not scale["people"]:
        return people.select("user_id", F.lit(1).alias("group_no"), F.lit(0).cast("long").alias("people"), *HABITS)
    scaled = _rescaled(people, scale)
    cell = [F.floor(F.asinh(x) * CELLS_PER_UNIT).alias(f"cell_{n}") for n, x in enumerate(scaled)]
    units = [F.sum(F.round(x * 1e6).cast("decimal(38,0)")).alias(f"sum_{n}") for n, x in enumerate(scaled)]
    cells = people.groupBy(*cell).agg(*units, F.count(F.lit(1)).alias("size")).orderBy("cell_0", "cell_1", "cell_2").collect()
    sizes = np.array([row["size"] for row in cells], float)
    sums = np.array([[float(row[f"sum_{n}"]) for n in range(3)] for row in cells])
    centres = _centres(sums / 1e6 / sizes[:, None], sizes, groups)
    distances = [
        F.struct(sum((x - float(at)) ** 2 for x, at in zip(scaled, centre)).alias("distance"), F.lit(number).alias("group_no"))
        for number, centre in enumerate(centres, 1)
    ]
    nearest = F.array_min(F.array(*distances))["group_no"]
    grouped = people.withColumn("group_no", nearest)
    sizes_of = grouped.groupBy("group_no").agg(F.count(F.lit(1)).alias("people"))
    return grouped.join(sizes_of, "group_no").select("user_id", "group_no", "people", *HABITS)


def _sequences_sql() -> str:
    from dailyvitals.operators.weekly import WEEKLY_HABIT_LABELS_SQL

    # Patterns as lists of stages, matched week by week.
    return f"""
WITH labels AS ({WEEKLY_HABIT_LABELS_SQL}),
weeks AS (SELECT user_id, week_start, [sleep_band, activity_band, steps_band] AS held FROM labels),
sets AS (
  SELECT DISTINCT user_id, week_start, list_sort(list_distinct([a, b, c])) AS stage
  FROM (SELECT user_id, week_start, unnest(held) AS a, held FROM weeks),
       LATERAL (SELECT unnest(held) AS b), LATERAL (SELECT unnest(held) AS c)
),
followed AS (
  SELECT user_id, [stage] AS stages FROM sets
  UNION SELECT x.user_id, [x.stage, y.stage] FROM sets x JOIN sets y
    ON x.user_id = y.user_id AND x.week_start < y.week_start AND len(x.stage) + len(y.stage) <= 3
  UNION SELECT x.user_id, [x.stage, y.stage, z.stage]
    FROM (SELECT user_id, stage, min(week_start) AS week_start FROM sets WHERE len(stage) = 1 GROUP BY ALL) x
    JOIN sets y ON x.user_id = y.user_id AND x.week_start < y.week_start AND len(y.stage) = 1
    JOIN (SELECT user_id, stage, max(week_start) AS week_start FROM sets WHERE len(stage) = 1 GROUP BY ALL) z
      ON y.user_id = z.user_id AND y.week_start < z.week_start
)
SELECT array_to_string(list_transform(stages, lambda s: array_to_string(s, ' + ')), ' -> ') AS pattern,
       len(stages) AS stages, count(*) AS people, count(*) / (SELECT count(DISTINCT user_id) FROM weeks) AS share
FROM followed GROUP BY followed.stages HAVING share >= 0.3
"""


HABIT_SEQUENCES_SQL = _sequences_sql()
