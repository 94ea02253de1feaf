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
           sales
    FROM raw
)
SELECT DISTINCT week_number FROM c WHERE week_date = DATE '2020-06-15'
