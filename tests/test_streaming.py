"""The streaming jobs end equal to their batch forms once the whole table has arrived."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pitpanel.plans import feature_jobs as J
from pitpanel.streaming import label_stream

from .compare import normalized


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_label_stream_equals_batch(spark, sf0001):
    state = tempfile.mkdtemp(prefix="label-stream-test-")
    streamed = label_stream.market_value_labels_stream(spark, sf0001, state)
    assert _rows(streamed) == _rows(J.market_value_labels(spark, sf0001))
    # The written picks are the only state: the checkpoint holds no second copy.
    assert not os.path.exists(os.path.join(state, "checkpoint", "state"))


def test_label_stream_survives_a_stop_between_write_and_commit(spark, sf0001):
    state = tempfile.mkdtemp(prefix="label-stream-test-")
    label_stream.run_label_stream(spark, sf0001, state)
    commits = os.path.join(state, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # As if the run had stopped after writing its last batch: the batch is there, its commit is not.
    os.rename(os.path.join(commits, last), os.path.join(state, f"commit-{last}"))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.rename(crc, os.path.join(state, f"commit-{last}.crc"))
    again = label_stream.market_value_labels_stream(spark, sf0001, state)
    assert _rows(again) == _rows(J.market_value_labels(spark, sf0001))
