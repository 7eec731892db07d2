"""Map tiles, the weather before incidents, and the resumed climate load."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction

from emberwatch.plans import fire_reports, fire_reports_sql, weather, weather_sql
from emberwatch.sources.tables import SCHEMAS, Tables
from tests.compare import assert_same
from tests.conftest import duck_for


def test_map_tiles_match_sql(spark, data_dir):
    assert_same(fire_reports.fire_map_tiles(spark, data_dir), duck_for(data_dir).execute(fire_reports_sql.FIRE_MAP_TILES_SQL).df())


def test_tiles_add_up_to_the_wider_ones(spark):
    rng = random.Random(1)
    rows = [(rng.uniform(-90, 90), rng.uniform(-180, 180), dt.date(2024, 1, 1), None) for _ in range(300)]
    rows += [(90.0, 180.0, dt.date(2024, 1, 2), 1.0), (-90.0, -180.0, dt.date(2024, 1, 2), 1.0), *rows[:5]]
    tiles = fire_reports.map_tiles(spark.createDataFrame(rows, "latitude double, longitude double, acq_date date, frp double")).collect()
    levels = {zoom: Counter({(t.tile_x, t.tile_y): t.n_detections for t in tiles if t.zoom == zoom}) for zoom in range(5, 15)}
    assert all(level.total() == 302 for level in levels.values())
    for zoom in range(5, 14):
        wider = Counter()
        for (x, y), n in levels[zoom + 1].items():
            wider[x // 2, y // 2] += n
        assert wider == levels[zoom]
    assert levels[5][31, 0] and levels[5][0, 31]


def test_weather_before_incidents(spark):
    rng = random.Random(2)
    start = dt.date(2024, 1, 1)
    pixels = [(8.25, 75.0), (8.5, 75.0), (8.25, 75.25), (8.5, 75.25), (9.75, 76.0)]
    daily = [
        (*pixel, start + dt.timedelta(days=day), rng.choice([None, 30.0, 31.5]), 50.0 + day, None, rng.choice([None, 0.5, 1.9, 2.0, 7.0]))
        for pixel in pixels for day in rng.sample(range(60), 25)
    ]
    # The tiles 837 and 7512 are as far from one pixel as from the next.
    incidents = sorted({(start + dt.timedelta(days=rng.randrange(90)), rng.choice([837, 830, 862, 1270]), rng.choice([7512, 7500, 7730])) for _ in range(60)})
    got = fire_reports.weather_of_incidents(
        spark.createDataFrame(incidents, "start_date date, tile_lat int, tile_lon int"),
        spark.createDataFrame(daily, "latitude double, longitude double, date date, temperature double, humidity double, wind_speed double, rainfall double"),
    ).collect()
    assert sorted(tuple(r)[:3] for r in got) == incidents
    mean = lambda values: sum(values) / len(values) if values else None
    for r in got:
        centre = [Fraction(2 * tile + 1, 200) for tile in (r.tile_lat, r.tile_lon)]
        pixel = min(pixels, key=lambda p: (sum((Fraction(str(a)) - b) ** 2 for a, b in zip(p, centre)), p))
        assert (r.latitude, r.longitude) == pixel
        earlier = [d for d in daily if d[:2] == pixel and d[2] < r.start_date]
        week = [d for d in earlier if (r.start_date - d[2]).days <= 7]
        column = lambda n: [d[n] for d in week if d[n] is not None]
        rain = [d[2] for d in earlier if d[6] is not None and d[6] >= 2]
        assert r.n_days == len(week)
        assert (r.temperature, r.humidity, r.wind_speed) == (mean(column(3)), mean(column(4)), None)
        assert r.rainfall == (sum(column(6)) if column(6) else None)
        assert r.dry_days == ((r.start_date - max(rain)).days if rain else None)


def test_incidents_without_weather_stay(spark):
    incidents = spark.createDataFrame([(dt.date(2024, 1, 1), 830, 7500)], "start_date date, tile_lat int, tile_lon int")
    row = fire_reports.weather_of_incidents(incidents, weather.daily_pixels(spark.createDataFrame([], SCHEMAS["weather_hourly"]))).first()
    assert row.n_days == 0 and row.latitude is None and row.rainfall is None and row.dry_days is None


def test_climate_load_matches_sql_and_repeats(spark, data_dir):
    want = duck_for(data_dir).execute(weather_sql.BACKFILL_ZONE_CLIMATE_SQL).df()
    for _ in range(2):
        assert_same(weather.backfill_zone_climate(spark, data_dir), want)


def test_climate_load_resumes_after_a_stop(spark, sf_tiny, scratch_dir):
    t = Tables(spark, sf_tiny)
    some = t.zone_climate.where("day(date) > 2 AND district < 'M'")
    whole = weather.backfill_climate(some, t.zones, t.weather_hourly, f"{scratch_dir}/whole")
    rows = sorted(map(tuple, whole.select("district", "date").collect()))
    # A load that ended after some of the days.
    weather.backfill_climate(some, t.zones, t.weather_hourly.where("day(valid_time) = 1"), f"{scratch_dir}/stopped")
    resumed = weather.backfill_climate(some, t.zones, t.weather_hourly, f"{scratch_dir}/stopped")
    assert sorted(map(tuple, resumed.select("district", "date").collect())) == rows
    assert len(set(rows)) == len(rows) > 0
    panel = spark.read.parquet(f"{scratch_dir}/stopped")
    assert panel.count() == some.count() + len(rows)
