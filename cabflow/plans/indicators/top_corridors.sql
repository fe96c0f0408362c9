-- uses: ride_metres
SELECT floor(x0 / 500)::BIGINT AS origin_x, floor(y0 / 500)::BIGINT AS origin_y,
       floor(x1 / 500)::BIGINT AS destination_x, floor(y1 / 500)::BIGINT AS destination_y,
       count(*) AS rides
FROM ride_metres
GROUP BY 1, 2, 3, 4
HAVING 500 * count(*) >= (SELECT count(*) FROM ride_metres)
