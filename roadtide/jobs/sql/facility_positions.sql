-- Each distinct pair of facility coordinates on the plane.
SELECT facilitylongitude, facilitylatitude, k * cos(north) * sin(east) AS x,
    k * sqrt(0.5) * (sin(north) - cos(north) * cos(east)) AS y
FROM (
    SELECT DISTINCT facilitylongitude, facilitylatitude,
        radians(facilitylongitude + 100) AS east, radians(facilitylatitude) AS north,
        6370997 * sqrt(2 / (1 + sqrt(0.5) * (sin(north) + cos(north) * cos(east)))) AS k
    FROM typed_rows
)
WHERE k IS NOT NULL
