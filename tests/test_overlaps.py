"""Overlapping attempts on made-up logs; the stored ones hold none."""

import datetime as dt
import random

from layerkit.plans import runs
from tests.support import compare, duck
from tests.tables import T0, write_tables


def test_overlaps_match_sql_for_short_and_long_attempts(spark, scratch):
    draw, rows = random.Random(11), []
    for i in range(250):
        start = T0 + dt.timedelta(seconds=draw.randint(0, 200) * 60)
        length = draw.choice([0, 60, 600, 3600, 86_400 * 20] if i % 50 == 0 else [0, 60, 600, 1200])
        end = None if i % 17 == 0 else start + dt.timedelta(seconds=length)
        rows += [(i, i // 3, "build_silver", 1, "success", start, end, 0, None)] * (1 + (i % 9 == 0))
    write_tables(spark, scratch, task_attempts=rows)
    con = duck(scratch)
    assert con.execute(f"select count(*) from ({runs.OVERLAPPING_ATTEMPTS_SQL})").fetchone()[0] > 500
    assert compare(runs.overlapping_stage_attempts(spark, scratch), con, runs.OVERLAPPING_ATTEMPTS_SQL) is None
