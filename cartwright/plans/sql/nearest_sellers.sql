WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
), places AS (
    SELECT zip, median(lat) AS lat, median(lng) AS lng FROM points GROUP BY zip
), customers AS (
    SELECT DISTINCT customer_zip_code_prefix, lat, lng FROM raw_customers JOIN places ON zip = customer_zip_code_prefix
), pairs AS (
    SELECT customer_zip_code_prefix, seller_id, 2 * 6371 * asin(sqrt(least(1,
        pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
        + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin((radians(c.lng) - radians(p.lng)) / 2), 2)))) AS km
    FROM customers c, raw_sellers JOIN places p ON p.zip = seller_zip_code_prefix
)
SELECT customer_zip_code_prefix,
       row_number() OVER (PARTITION BY customer_zip_code_prefix ORDER BY km, seller_id)::INT AS rank, seller_id, km
FROM pairs QUALIFY rank <= 5
