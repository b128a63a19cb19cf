"""Small builders of raw and curated rows for tests."""

from __future__ import annotations

from fuelcast.operators.curation import bands_frame

# A made-up raw reading; tests override single fields of it.
BASE = {
    "event_id": "report-7", "country_code": "br", "region_code": "sp", "city": "campinas", "station_id": "br-704",
    "brand": "azulina", "fuel_type": "gasoline", "currency": "brl", "price": 6.12, "tax_percent": 24.5,
    "latitude": -22.905611, "longitude": -47.060833, "effective_date": "2026-04-01",
    "collected_at": "2026-04-01T10:00:00", "source_api": "test-feed",
}


def bands(spark):
    """Made-up price bands."""
    return bands_frame(spark, {("BR", "GASOLINE"): (4.5, 12.25), ("US", "GASOLINE"): (1.5, 9.5)})
