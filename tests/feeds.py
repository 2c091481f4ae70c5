"""Small feeds built row by row for the tests; every payload is made up for the tests."""

import datetime as dt

from callscope.schemas import FEED_SCHEMA

T0 = dt.datetime(2026, 5, 1, 0, 0, 0)


def feed(spark, topic, payloads, keys=None, partition=0, times=None, offsets=None):
    """A feed DataFrame with one record per payload; str payloads are UTF-8 encoded."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        key = keys[i] if keys else None
        rows.append(
            (
                key.encode("utf-8") if isinstance(key, str) else key,
                value,
                topic,
                partition,
                offsets[i] if offsets else i,
                times[i] if times else T0 + dt.timedelta(minutes=i),
                0,
            )
        )
    return spark.createDataFrame(rows, FEED_SCHEMA)
