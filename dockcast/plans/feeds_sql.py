"""DuckDB SQL equivalents of the station feed jobs."""


def _extract_integer(field: str, sql_type: str = "INT") -> str:
    is_integer = f"json_type(element, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(element ->> '$.{field}' AS {sql_type}) END AS {field}"


def _extract_double(field: str) -> str:
    is_numeric = f"json_type(element, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_numeric} THEN try_cast(element ->> '$.{field}' AS DOUBLE) END AS {field}"


USABLE_FETCHES = """
SELECT fetch_id, system_id, snapshot_ts, feed, document -> '$.data.stations[*]' AS stations
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM station_feeds)
WHERE http_status = 200 AND json_type(document, '$.data.stations') = 'ARRAY'"""

STATION_FEED_SCAN = f"""
SELECT fetch_id, element_no::INT AS element_no, system_id, snapshot_ts, feed,
       element ->> '$.station_id' AS station_id, element ->> '$.short_name' AS short_name,
       element ->> '$.name' AS name, {_extract_double("lat")}, {_extract_double("lon")}, {_extract_integer("capacity")},
       {_extract_integer("num_bikes_available")}, {_extract_integer("num_ebikes_available")},
       {_extract_integer("num_docks_available")}, {_extract_integer("last_reported", "BIGINT")}
FROM (SELECT * EXCLUDE (stations), unnest(stations) AS element,
             generate_subscripts(stations, 1) AS element_no
      FROM ({USABLE_FETCHES}))"""

STATION_AVAILABILITY = f"""
WITH elements AS (
    SELECT * FROM ({STATION_FEED_SCAN})
    WHERE fetch_id IN (
        SELECT max(fetch_id) FROM ({USABLE_FETCHES}) GROUP BY system_id, snapshot_ts, feed
    )
)
SELECT system_id, snapshot_ts, strftime(snapshot_ts, '%Y%m%d_%H%M') AS stamp, station_id,
       i.short_name, i.name, s.num_bikes_available, s.num_ebikes_available, s.num_docks_available,
       i.capacity, s.last_reported,
       s.num_bikes_available - s.num_ebikes_available AS num_cl_bikes_available
FROM elements i JOIN elements s USING (system_id, snapshot_ts, station_id)
WHERE i.feed = 'station_information' AND s.feed = 'station_status'"""
