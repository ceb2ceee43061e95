"""Settings for large runs."""

from __future__ import annotations

from weathervane import session


def test_partition_count_grows_with_input():
    assert session.shuffle_partitions_for(0) == 200
    assert session.shuffle_partitions_for(100 * 2 ** 40) == 100 * 2 ** 40 // (256 * 2 ** 20)


class RecordingBuilder:
    """Stands in for a session builder and records the settings it is given."""

    def __init__(self):
        self.options = {}

    def config(self, key, value):
        self.options[key] = value
        return self


def test_configure_sets_adaptive_execution():
    options = session.configure(RecordingBuilder(), input_bytes=10 * 2 ** 40).options
    assert options["spark.sql.adaptive.enabled"] == "true"
    assert int(options["spark.sql.shuffle.partitions"]) == 40960
