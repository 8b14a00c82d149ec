-- uses: telemetry_features AS classified, beliefs
SELECT band::INT AS band, count(belief) AS total, count(*) FILTER (door) AS door_rows, avg(belief) AS mean_belief,
    avg(door::INT) AS door_share
FROM range(10) bands(band) LEFT JOIN beliefs ON band = least(floor(belief * 10), 9)
GROUP BY ALL
