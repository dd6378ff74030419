-- Items, freight and great-circle distance between the states of seller and customer.
WITH places AS (
  SELECT zip, radians(median(lat)) AS lat, radians(median(lng)) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
        FROM raw_geolocation WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180)
  GROUP BY 1),
shipped AS (
  SELECT seller_state, customer_state, freight_value, 2 * 6371 * asin(least(1, sqrt(
           sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) AS km,
         a.zip IS NOT NULL AND b.zip IS NOT NULL AS located
  FROM raw_order_items JOIN raw_orders USING (order_id) JOIN raw_customers USING (customer_id)
  JOIN raw_sellers USING (seller_id)
  LEFT JOIN places a ON a.zip = seller_zip_code_prefix LEFT JOIN places b ON b.zip = customer_zip_code_prefix)
SELECT seller_state, customer_state, count(*) AS items, avg(freight_value) AS avg_freight,
       count_if(located) AS located, avg(km) FILTER (located) AS avg_km
FROM shipped GROUP BY 1, 2
