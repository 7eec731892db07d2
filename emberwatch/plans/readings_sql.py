"""Reference SQL (DuckDB dialect) for the field reading job."""


def _scaled(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
        f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    )


READING_FEATURES_SQL = f"""
WITH kept AS (
  SELECT location, try_strptime(timestamp, '%d-%m-%Y %H:%M') AS ts, temperature, humidity, wind_speed,
         vegetation_index
  FROM readings
  WHERE try_strptime(timestamp, '%d-%m-%Y %H:%M') IS NOT NULL
)
SELECT location, ts, hour(ts) AS hour, day(ts) AS day, month(ts) AS month,
  {_scaled('temperature')}, {_scaled('humidity')}, {_scaled('wind_speed')}, {_scaled('vegetation_index')}
FROM kept
"""
