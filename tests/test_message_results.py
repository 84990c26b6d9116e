"""Results of campaign messages while opens are reported: order, copies, replays and rejected reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from sendwise.operators.engagement import HOUR, engagement_history
from sendwise.streaming import results

START = datetime(2024, 3, 4, 9)
SEND_SCHEMA = "send_id bigint, customer_id bigint, sent_at timestamp_ntz"


def _after(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _sends(spark):
    return spark.createDataFrame([(1, 10, START), (2, 10, START), (3, 11, _after(5)), (4, 10, _after(50))], SEND_SCHEMA)


# Reports made up for the tests, in order of arrival.
REPORTS = [
    (1, _after(3), _after(4)), (1, _after(3), _after(6)), (3, _after(2), _after(7)), (9, _after(8), _after(9)),
    (1, _after(1), _after(60)), (2, None, _after(61)), (2, _after(0), _after(62)),
]


def _results(df):
    return {r.send_id: (r.opened, r.opens, r.first_opened_at) for r in df.collect()}


def test_results_survive_restarts_and_replays(spark, scratch_dir):
    source, target, checkpoint = (f"{scratch_dir}/{name}" for name in ("reports", "table", "checkpoint"))
    sends = _sends(spark)
    run = lambda known=sends: _results(results.results_stream(spark, known, source, target, checkpoint, 1, merge_every=2))
    seen = []
    for part in (REPORTS[:2], REPORTS[2:4], REPORTS[4:]):
        spark.createDataFrame(part, results.REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        seen.append(run())
    assert seen[0][1] == (1, 1, _after(3)) and seen[0][2] == (0, 0, None)
    assert seen[-1] == {1: (1, 2, _after(1)), 2: (1, 1, _after(0)), 3: (0, 0, None), 4: (0, 0, None)} == run()
    reasons = {(r.send_id, r.reason) for r in results.quarantined_opens(spark, target).collect()}
    assert reasons == {(3, "before_message"), (9, "unknown_message"), (2, "no_time")}
    late = sends.union(spark.createDataFrame([(9, 12, START)], SEND_SCHEMA))
    assert run(late)[9] == (1, 1, _after(8))


def test_history_holds_only_what_was_known(spark):
    opens = spark.createDataFrame(REPORTS, results.REPORT_SCHEMA)
    later = spark.createDataFrame([(5, 10, _after(60)), (6, 10, _after(61)), (7, 10, _after(90 * 24)), (8, 10, _after(90 * 24 + 1))], SEND_SCHEMA)
    found = engagement_history(_sends(spark).union(later), opens)
    told = {r.send_id: (r.messages, r.opened, r.response / HOUR) for r in found.collect()}
    assert told[1] == told[2] == told[3] == (0, 0, 0)
    assert told[4] == (2, 1, 3) and told[5] == (3, 1, 3)
    # The report of the earlier open has landed by now, and messages leave after 90 days.
    assert told[6] == (4, 1, 1) and told[7] == (5, 2, 1) and told[8] == (4, 0, 0)
