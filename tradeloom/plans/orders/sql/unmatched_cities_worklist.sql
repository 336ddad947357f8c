SELECT *, row_number() OVER (ORDER BY province NULLS LAST, city NULLS LAST) AS work_rank
FROM (
    SELECT <<trim: province>> AS province, <<trim: city>> AS city, count(*) AS row_count
    FROM <<order_geography>> WHERE standard_city = '-' GROUP BY 1, 2
)
