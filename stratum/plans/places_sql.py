"""Results of ``places`` stated in DuckDB SQL."""

# Compares all pairs of accidents.
ACCIDENT_NEIGHBOURS_SQL = r"""
WITH parts AS (
  SELECT accident_id, regexp_extract(replace(latlong, '''', ''),
           '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s+([+-]?[0-9]+(?:\.[0-9]+)?)\s*\)\s*$',
           ['lat', 'lon']) AS p
  FROM accidents),
points AS (
  SELECT accident_id, radians(try_cast(p.lat AS DOUBLE)) AS lat, radians(try_cast(p.lon AS DOUBLE)) AS lon FROM parts
  WHERE try_cast(p.lat AS DOUBLE) BETWEEN -90 AND 90 AND try_cast(p.lon AS DOUBLE) BETWEEN -180 AND 180),
counts AS (
  SELECT a.accident_id, count(*) - 1 AS neighbours FROM points a JOIN points b
  ON 2 * 6371000 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
                                      + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 250
  GROUP BY a.accident_id)
SELECT accident_id, neighbours FROM accidents LEFT JOIN counts USING (accident_id)"""
