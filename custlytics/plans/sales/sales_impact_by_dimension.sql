WITH raw AS (
    SELECT *,
           CASE WHEN regexp_full_match(week_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                THEN try_strptime(split_part(week_date, '/', 1) || '/' || split_part(week_date, '/', 2)
                                  || '/20' || split_part(week_date, '/', 3), '%d/%m/%Y')::DATE
           END AS d
    FROM weekly_sales
),
c AS (
    SELECT d AS week_date,
           weekofyear(d)::INTEGER AS week_number,
           month(d)::INTEGER AS month_number,
           year(d)::INTEGER AS calendar_year,
           region, platform, segment,
           CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'Unknown' END AS age_band,
           CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'Unknown' END
               AS demographic,
           transactions,
           CASE WHEN transactions <> 0
                THEN ((sign(sales) * sign(transactions)
                       * ((2 * abs(sales)::HUGEINT * 100 + abs(transactions)) // (2 * abs(transactions))))
                      / 100)::DECIMAL(23, 2)
           END AS avg_transaction,
           sales,
           customer_type
    FROM raw
)
, g AS (
    SELECT 'region' AS dimension, region::VARCHAR AS value,
           sum(sales) FILTER (WHERE week_number BETWEEN 13 AND 24) AS b,
           sum(sales) FILTER (WHERE week_number BETWEEN 25 AND 36) AS a
    FROM c WHERE calendar_year = 2020 AND week_number BETWEEN 13 AND 36
    GROUP BY region
    UNION ALL
    SELECT 'platform' AS dimension, platform::VARCHAR AS value,
           sum(sales) FILTER (WHERE week_number BETWEEN 13 AND 24) AS b,
           sum(sales) FILTER (WHERE week_number BETWEEN 25 AND 36) AS a
    FROM c WHERE calendar_year = 2020 AND week_number BETWEEN 13 AND 36
    GROUP BY platform
    UNION ALL
    SELECT 'age_band' AS dimension, age_band::VARCHAR AS value,
           sum(sales) FILTER (WHERE week_number BETWEEN 13 AND 24) AS b,
           sum(sales) FILTER (WHERE week_number BETWEEN 25 AND 36) AS a
    FROM c WHERE calendar_year = 2020 AND week_number BETWEEN 13 AND 36
    GROUP BY age_band
    UNION ALL
    SELECT 'demographic' AS dimension, demographic::VARCHAR AS value,
           sum(sales) FILTER (WHERE week_number BETWEEN 13 AND 24) AS b,
           sum(sales) FILTER (WHERE week_number BETWEEN 25 AND 36) AS a
    FROM c WHERE calendar_year = 2020 AND week_number BETWEEN 13 AND 36
    GROUP BY demographic
    UNION ALL
    SELECT 'customer_type' AS dimension, customer_type::VARCHAR AS value,
           sum(sales) FILTER (WHERE week_number BETWEEN 13 AND 24) AS b,
           sum(sales) FILTER (WHERE week_number BETWEEN 25 AND 36) AS a
    FROM c WHERE calendar_year = 2020 AND week_number BETWEEN 13 AND 36
    GROUP BY customer_type
)
SELECT dimension, value, (a - b)::BIGINT AS sales_change,
       CASE WHEN b <> 0 THEN (sign((100 * (a - b))) * sign(b) * ((2 * abs((100 * (a - b))::HUGEINT) * 100 + abs(b)) // (2 * abs(b))))::DOUBLE / 100 END AS change_pct
FROM g
ORDER BY change_pct NULLS LAST, dimension, value NULLS LAST
