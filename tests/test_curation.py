import datetime as dt

import pytest

LOAD = "2026-04-02T00:00:00Z"


def test_empty_band_table_is_rejected(spark):
    from fuelcast.operators.curation import bands_frame
    with pytest.raises(ValueError):
        bands_frame(spark, {})
