SELECT a.city AS city_a, b.city AS city_b, (2 * 6371.0 * asin(CASE WHEN sqrt((pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) > 1 THEN 1 ELSE sqrt((pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) END)) AS km
FROM geo_cities a JOIN geo_cities b ON a.id <> b.id
WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND b.lat IS NOT NULL AND b.lng IS NOT NULL
