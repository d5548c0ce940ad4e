from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrames written during the test, in order."""
    dfs, original_init = [], DataFrameWriter.__init__

    def recording_init(writer, df):
        dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return dfs


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins so queries are planned as if every table were large."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
