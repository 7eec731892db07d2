"""Reference SQL (DuckDB dialect) for the telemetry classification job."""


def _has_keys(obj: str, keys: list[str]) -> str:
    return "list_has_all(json_keys(" + obj + "), [" + ", ".join(f"'{k}'" for k in keys) + "])"


_ELEMS = "json_extract(payload, '$[*]')"

VALIDATE_TELEMETRY_SQL = f"""
WITH m AS (SELECT DISTINCT ON (seq) seq, topic, payload FROM messages ORDER BY seq),
k AS (
  SELECT seq, payload,
    CASE WHEN regexp_full_match(topic, 'fw/sensors/[^/]+/data') THEN 'sensor'
         WHEN topic = 'fw/satellite' THEN 'satellite'
         WHEN topic = 'fw/meteorological' THEN 'weather' ELSE 'other' END AS kind,
    coalesce(json_valid(payload), false) AS ok
  FROM m
),
r AS (
  SELECT seq, kind, CASE
    WHEN kind = 'other' THEN 'unknown_topic'
    WHEN NOT ok THEN 'not_json'
    WHEN kind = 'sensor' AND json_type(payload) <> 'OBJECT' THEN 'wrong_shape'
    WHEN kind <> 'sensor' AND json_type(payload) <> 'ARRAY' THEN 'wrong_shape'
    WHEN kind <> 'sensor' AND NOT coalesce(list_bool_and(list_transform({_ELEMS}, lambda e: json_type(e) = 'OBJECT')), true)
      THEN 'wrong_shape'
    WHEN kind <> 'sensor' AND json_array_length(payload) = 0 THEN 'empty_list'
    WHEN kind = 'sensor' AND NOT {_has_keys('payload', ['sensor_id', 'timestamp', 'temperature_c', 'humidity_rh', 'smoke_co_ppm'])}
      THEN 'missing_key'
    WHEN kind = 'satellite'
      AND NOT list_bool_and(list_transform({_ELEMS}, lambda e: {_has_keys('e', ['forest_grid_id', 'image_timestamp', 'avg_ndvi'])}))
      THEN 'missing_key'
    WHEN kind = 'weather'
      AND NOT list_bool_and(list_transform({_ELEMS}, lambda e: {_has_keys('e', ['forest_grid_id', 'met_timestamp', 'avg_wind_speed_kmh'])}))
      THEN 'missing_key'
  END AS reason
  FROM k
)
SELECT seq, kind, reason IS NULL AS accepted, reason FROM r
"""
