WITH weeks AS (
    SELECT
        region,
        CAST(year(try_strptime(week_date, '%d/%m/%y')) AS INTEGER) AS y,
        CAST(weekofyear(try_strptime(week_date, '%d/%m/%y')) AS INTEGER) AS w,
        CAST(sum(sales) AS DOUBLE) AS sales
    FROM weekly_sales
    GROUP BY ALL
),
fitted AS (SELECT * FROM weeks WHERE (y < 2020 AND w BETWEEN 13 AND 37) OR (y = 2020 AND w BETWEEN 13 AND 24)),
compared AS (SELECT * FROM weeks WHERE y = 2020 AND w BETWEEN 25 AND 37),
means AS (SELECT region, w, count(*) AS n, avg(y) AS my, avg(sales) AS ms FROM fitted GROUP BY region, w),
slopes AS (
    SELECT
        region,
        count(*) AS n,
        count(DISTINCT w) + 1 AS coefficients,
        sum((y - my) ** 2) AS xx,
        sum((y - my) * (sales - ms)) / nullif(sum((y - my) ** 2), 0) AS slope
    FROM fitted JOIN means USING (region, w)
    GROUP BY region
),
variances AS (
    SELECT f.region, sum((sales - ms - slope * (y - my)) ** 2) / nullif(any_value(s.n - coefficients), 0) AS variance
    FROM fitted f JOIN means m USING (region, w) JOIN slopes s ON s.region = f.region
    GROUP BY f.region
),
totals AS (
    SELECT
        c.region,
        CAST(sum(c.sales) AS BIGINT) AS actual_sales,
        CASE WHEN count(*) = count(ms) THEN sum(ms + slope * (2020 - my)) END AS expected_sales,
        sqrt(any_value(variance) * (count(*) + sum(1.0 / m.n) + sum(2020 - my) ** 2 / nullif(any_value(xx), 0))) AS error
    FROM compared c
    LEFT JOIN means m USING (region, w)
    LEFT JOIN slopes s ON s.region = c.region
    LEFT JOIN variances v ON v.region = c.region
    GROUP BY c.region
)
SELECT
    region,
    actual_sales,
    expected_sales,
    actual_sales - expected_sales AS difference,
    CASE WHEN expected_sales IS NOT NULL THEN error END AS std_error
FROM totals
