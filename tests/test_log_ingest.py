"""Text logs sorted into a clean and a quarantine table: repeats, restarts and failures change nothing."""

from __future__ import annotations

from collections import Counter

import pytest

from tessera.streaming import log_ingest
from tests.test_streaming import made_up_lines


def sort_all(spark, lines):
    """The same lines in one batch."""
    frame = spark.createDataFrame([(line,) for line in lines], "value string")
    return Counter(map(tuple, log_ingest.sorted_out(log_ingest.new_lines(frame)).drop("log").collect()))


def ingested(spark, root):
    return Counter(r for log in ("clean", "quarantine") for r in map(tuple, log_ingest.read_log(spark, root, log).collect()))


def test_repeats_restarts_and_failures_change_nothing(spark, tmp_path, monkeypatch):
    # Made-up lines, among them an empty one, one with spaces around it and repeats.
    lines = [value for _, _, value in made_up_lines(90)] + ["", "  ", " x ", "x"]
    incoming, root, checkpoint = tmp_path / "incoming", str(tmp_path / "logs"), str(tmp_path / "checkpoint")
    (incoming / "day").mkdir(parents=True)

    def deliver(name, some):
        (incoming / name).write_text("".join(f"{line}\n" for line in some), encoding="utf-8")

    def run():
        query = log_ingest.start_log_ingest(spark, str(incoming), root, checkpoint, max_files_per_trigger=1)
        assert query.awaitTermination(300)

    deliver("a.log", lines[:40])
    deliver("day/b.log", lines[30:60])
    run()
    assert ingested(spark, root) == sort_all(spark, lines[:60])

    whole = log_ingest._append_to_logs

    def failing(path):
        """Write the clean table only, then stop."""

        def append(batch, epoch_id):
            whole(path)(batch.where("log = 'clean'"), epoch_id)
            raise RuntimeError("stopped between the two tables")

        return append

    deliver("a-again.log", lines[:40])
    deliver("c.log", lines[50:])
    monkeypatch.setattr(log_ingest, "_append_to_logs", failing)
    with pytest.raises(Exception, match="stopped between"):
        run()
    monkeypatch.undo()
    run()
    assert ingested(spark, root) == sort_all(spark, lines)
    reasons = {r["reason"] for r in log_ingest.read_log(spark, root, "quarantine").collect()}
    assert None not in reasons and len(reasons) > 1
