WITH clean AS (
    SELECT
        CAST(year(try_strptime(week_date, '%d/%m/%y')) AS INTEGER) AS calendar_year,
        region,
        platform,
        CASE right(segment, 1)
            WHEN '1' THEN 'Young Adults'
            WHEN '2' THEN 'Middle Aged'
            WHEN '3' THEN 'Retirees'
            WHEN '4' THEN 'Retirees'
            ELSE 'Unknown'
        END AS age_band,
        transactions,
        sales
    FROM weekly_sales
)
SELECT
    concat_ws(',',
        CASE WHEN grouping(calendar_year) = 0 THEN 'calendar_year' END,
        CASE WHEN grouping(region) = 0 THEN 'region' END,
        CASE WHEN grouping(platform) = 0 THEN 'platform' END,
        CASE WHEN grouping(age_band) = 0 THEN 'age_band' END
    ) AS grouped_by,
    calendar_year,
    region,
    platform,
    age_band,
    CAST(sum(transactions) AS BIGINT) AS transactions,
    CAST(sum(sales) AS BIGINT) AS sales
FROM clean
GROUP BY CUBE (calendar_year, region, platform, age_band)
HAVING count(*) > 0
