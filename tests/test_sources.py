import datetime as dt
import os
from fuelcast.sources.sinks import overwrite

# Made up for the test: landed lines with deliberate defects (a quoted number, the literal NaN,
# a truncated object, an empty line, an escaped character).
LINES = [
    '{"event_id": "a", "country_code": "br", "fuel_type": "gasoline", "price": 5.5, "latitude": 1.0, '
    '"longitude": 2.0, "effective_date": "1999-01-01", "collected_at": "2026-04-01T10:00:00", "extra": 1}',
    '{"price": "2.5", "event_id": "b"}',
    '{"event_id": "c", "price": NaN}',
    '{"event_id": "d", "price": 1.5',
    '',
    '{"event_id": "\\u00e9", "city": "São Paulo"}',
]


def write_tree(root):
    for day in ("2026-04-01", "2026-04-02"):
        folder = os.path.join(root, f"effective_date={day}")
        os.makedirs(folder)
        with open(os.path.join(folder, "prices-001.jsonl"), "w", encoding="utf-8") as f:
            f.write("\n".join(LINES) + "\n")


def test_overwrite_replaces_and_partitions(spark, tmp_path):
    out = str(tmp_path / "t")
    df = spark.createDataFrame([(dt.date(2026, 4, 1), 1), (dt.date(2026, 4, 2), 2)], "effective_date date, v int")
    overwrite(df, out, partition_by=["effective_date"])
    overwrite(df.filter("v = 1"), out, partition_by=["effective_date"])
    assert spark.read.parquet(out).count() == 1
    assert any(p.startswith("effective_date=") for p in os.listdir(out))
