"""Tables that streams keep current are replaced without a gap."""

import pytest
from stockpulse.sources.tables import read_table
from stockpulse.sources.versions import read_current, replace_table


def test_a_write_that_stops_leaves_the_version_before(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    with pytest.raises(FileNotFoundError):
        read_current(spark, table)
    replace_table(spark, table, spark.range(5).write.parquet)

    def stops_halfway(folder: str) -> None:
        spark.range(2).write.parquet(folder)
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        replace_table(spark, table, stops_halfway)
    assert read_current(spark, table).count() == 5
