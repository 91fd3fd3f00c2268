"""Alerts for silent senders, over streams that stop and go on.  The drops are made up."""

import datetime as dt
import random
import uuid
from collections import defaultdict

import pytest

from lakeprep.session import shared_root
from lakeprep.streaming.senders import DROP_SCHEMA, silent_senders

START = dt.datetime(2024, 1, 1)


def expected_alerts(drops):
    """Each drop is judged by looking at all drops."""
    alerts, by_source = [], defaultdict(list)
    for drop_id, landed, source in sorted(drops, key=lambda d: (d[1], d[0])):
        by_source[source].append((landed, drop_id))
    latest = max(d[1] for d in drops)
    for source, own in by_source.items():
        for n in range(1, len(own)):
            landed, drop_id = own[n]
            due = landed + 2 * (landed - own[0][0]) // n
            answered = own[n + 1][0] if n + 1 < len(own) else None
            if (answered is None and latest > due) or (answered is not None and answered > due):
                alerts.append((drop_id, source, landed, due))
    return sorted(alerts)


@pytest.mark.parametrize("runs", [1, 4])
def test_alerts_do_not_depend_on_the_batches(spark, runs):
    draw = random.Random(7)
    seconds = sorted(draw.choice([draw.randrange(4000), 100, 200]) for _ in range(60))
    drops = [(i, START + dt.timedelta(seconds=s, microseconds=draw.randrange(3)), draw.choice("aaabbc")) for i, s in enumerate(seconds)]
    drops.sort(key=lambda d: (d[1], d[0]))
    root = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    for run in range(runs):
        part = [(i, None, landed, source, None) for i, landed, source in drops[run * 60 // runs : (run + 1) * 60 // runs]]
        spark.createDataFrame(part, DROP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        found = silent_senders(spark, f"{root}/in", f"{root}/alerts", f"{root}/checkpoint")
    again = silent_senders(spark, f"{root}/in", f"{root}/alerts", f"{root}/checkpoint")
    expected = expected_alerts(drops)
    assert len(expected) > 5
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, again.collect())) == expected
