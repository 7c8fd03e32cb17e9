"""DuckDB reference SQL that gives the expected result of each calendar query in tests.

Where the library uses closed-form expressions, these queries enumerate the days instead.
"""

# All days in every year covered by the calendar or an invoice date. Easter uses Butcher's algorithm.
_DAYS = """
years AS (
    SELECT year(invoice_date) AS y FROM invoice_facts WHERE invoice_date IS NOT NULL
    UNION SELECT * FROM range(1995, 2020)
),
easters AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
        (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
        make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
    FROM years
),
counted AS (
    SELECT d, easter, y::INT AS y, quarter(d)::INT AS q, month(d)::INT AS m, dayname(d) AS name,
        strftime(d, '%Y%m%d')::INT AS date_key, strftime(d, '%m-%d') AS md, isodow(d) < 6 AS is_weekday,
        (row_number() OVER (PARTITION BY y, month(d), isodow(d) ORDER BY d))::INT AS nth,
        row_number() OVER (PARTITION BY y, month(d), isodow(d) ORDER BY d DESC) = 1 AS is_last,
        (row_number() OVER (PARTITION BY y, quarter(d), isodow(d) ORDER BY d))::INT AS nth_in_quarter,
        (row_number() OVER (PARTITION BY y, isodow(d) ORDER BY d))::INT AS nth_in_year,
        (count_if(isodow(d) = 7 OR day(d) = 1) OVER (PARTITION BY y, month(d) ORDER BY d))::INT AS week_of_month,
        (count_if(isodow(d) = 7 OR dayofyear(d) = 1) OVER (PARTITION BY y ORDER BY d))::INT AS week_of_year,
        min(d) OVER (PARTITION BY y, month(d)) AS first_day_of_month,
        max(d) OVER (PARTITION BY y, month(d)) AS last_day_of_month,
        min(d) OVER (PARTITION BY y, quarter(d)) AS first_day_of_quarter,
        max(d) OVER (PARTITION BY y, quarter(d)) AS last_day_of_quarter,
        min(d) OVER (PARTITION BY y) AS first_day_of_year,
        max(d) OVER (PARTITION BY y) AS last_day_of_year
    FROM (SELECT y, easter, make_date(y, 1, 1) + unnest(range(366))::INT AS d FROM easters)
    WHERE year(d) = y
),
days AS (
    SELECT *,
        CASE WHEN md = '01-01' THEN 'New Year''s Day'
            WHEN d = easter - 2 THEN 'Good Friday'
            WHEN d = easter + 1 THEN 'Easter Monday'
            WHEN m = 5 AND name = 'Monday' AND nth = 1 THEN 'Early May Bank Holiday'
            WHEN m = 5 AND name = 'Monday' AND is_last THEN 'Spring Bank Holiday'
            WHEN m = 8 AND name = 'Monday' AND is_last THEN 'Summer Bank Holiday'
            WHEN md = '12-25' THEN 'Christmas Day'
            WHEN md = '12-26' THEN 'Boxing Day' END AS holiday_uk,
        CASE WHEN md = '01-01' THEN 'New Year''s Day'
            WHEN m = 1 AND name = 'Monday' AND nth = 3 AND y >= 1983 THEN 'Martin Luther King Jr Day'
            WHEN md = '02-14' THEN 'Valentine''s Day'
            WHEN m = 2 AND name = 'Monday' AND nth = 3 THEN 'President''s Day'
            WHEN md = '03-17' THEN 'Saint Patrick''s Day'
            WHEN m = 5 AND name = 'Sunday' AND nth = 2 THEN 'Mother''s Day'
            WHEN m = 5 AND name = 'Monday' AND is_last THEN 'Memorial Day'
            WHEN m = 6 AND name = 'Sunday' AND nth = 3 THEN 'Father''s Day'
            WHEN md = '07-04' THEN 'Independence Day'
            WHEN m = 9 AND name = 'Monday' AND nth = 1 THEN 'Labor Day'
            WHEN md = '10-31' THEN 'Halloween'
            WHEN lag(m = 11 AND name = 'Monday' AND nth = 1) OVER (ORDER BY d) THEN 'Election Day'
            WHEN m = 11 AND name = 'Thursday' AND nth = 4 THEN 'Thanksgiving Day'
            WHEN md = '12-25' THEN 'Christmas Day' END AS holiday_usa
    FROM counted
),
calendar AS (SELECT * FROM days WHERE y BETWEEN 1995 AND 2019),
invoices AS (SELECT DISTINCT * FROM invoice_facts)"""

_OPEN_DAYS = f"""{_DAYS},
open_days AS (
    SELECT 'US' AS scheme, d FROM calendar WHERE is_weekday AND holiday_usa IS NULL
    UNION ALL SELECT 'UK', d FROM calendar WHERE is_weekday AND holiday_uk IS NULL
    UNION ALL SELECT '', d FROM calendar WHERE is_weekday
),
schemed AS (SELECT *, if(country IN ('US', 'UK'), country, '') AS scheme FROM invoices)"""

_DATED = "FROM invoices LEFT JOIN days ON d = invoice_date"
_AMOUNT = "coalesce(sum(amount), 0)::DECIMAL(24, 2)"

DATE_KEYS_AND_LABELS = f"""
WITH {_DAYS}
SELECT invoice_id, date_key, d AS date,
    strftime(d, '%d/%m/%Y') AS full_date_uk, strftime(d, '%m/%d/%Y') AS full_date_usa,
    day(d)::INT AS day_of_month,
    day(d) || if(day(d) // 10 = 1, 'th', coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th')) AS day_suffix,
    name AS day_name, dayofyear(d)::INT AS day_of_year, m AS month, monthname(d) AS month_name,
    (m - 3 * q + 3)::VARCHAR AS month_of_quarter, q AS quarter,
    ['First', 'Second', 'Third', 'Fourth'][q] AS quarter_name, y AS year, 'CY ' || y AS year_name,
    strftime(d, '%b-%Y') AS month_year, strftime(d, '%m%Y') AS mmyyyy
{_DATED}"""

WEEK_NUMBERS = f"""
WITH {_DAYS}
SELECT invoice_id, (dayofweek(d) + 1)::INT AS day_of_week_usa, isodow(d)::INT AS day_of_week_uk, is_weekday,
    nth AS day_of_week_in_month, nth_in_quarter AS day_of_quarter, nth_in_year AS day_of_week_in_year,
    week_of_month, nth_in_quarter AS week_of_quarter, week_of_year
{_DATED}"""

PERIOD_BOUNDS = f"""
WITH {_DAYS}
SELECT invoice_id, first_day_of_month, last_day_of_month, first_day_of_quarter, last_day_of_quarter,
    first_day_of_year, last_day_of_year
{_DATED}"""

US_HOLIDAYS = f"""
WITH {_DAYS}
SELECT invoice_id, holiday_usa, holiday_usa IS NOT NULL AS is_holiday_usa {_DATED}"""

UK_HOLIDAYS = f"""
WITH {_DAYS}
SELECT invoice_id, holiday_uk, holiday_uk IS NOT NULL AS is_holiday_uk,
    (SELECT holiday_uk FROM calendar WHERE y = 2014 AND md = days.md) AS holiday_uk_literal
{_DATED}"""

HOLIDAY_CORRECTIONS = f"""
WITH {_DAYS},
both_ways AS (
    SELECT d AS date, 'UK' AS country, holiday_uk AS holiday,
        (SELECT holiday_uk FROM days WHERE y = 2014 AND md = calendar.md) AS literal_holiday
    FROM calendar
    UNION ALL
    SELECT d, 'US', holiday_usa, if(count(DISTINCT md) OVER (PARTITION BY holiday_usa) = 1, holiday_usa, NULL)
    FROM calendar
)
SELECT b.*, count(invoice_id) AS n_invoices, {_AMOUNT} AS amount
FROM both_ways b LEFT JOIN invoices i ON invoice_date = date AND i.country = b.country
WHERE (holiday IS NULL) <> (literal_holiday IS NULL) GROUP BY ALL"""

ATTACH_CALENDAR = f"""
WITH {_DAYS}
SELECT invoice_id,
    coalesce(i.date_key, -1) AS issued_date_key, coalesce(i.y, 0) AS issued_year,
    coalesce(strftime(i.d, '%b-%Y'), 'NA') AS issued_month_year, i.is_weekday IS TRUE AS issued_is_weekday,
    coalesce(p.date_key, -1) AS paid_date_key, coalesce(p.y, 0) AS paid_year,
    coalesce(strftime(p.d, '%b-%Y'), 'NA') AS paid_month_year, p.is_weekday IS TRUE AS paid_is_weekday
FROM invoice_facts LEFT JOIN calendar i ON i.d = invoice_date LEFT JOIN calendar p ON p.d = paid_date"""

WEEKDAY_EXTENTS = f"""
WITH {_DAYS}
SELECT y AS year, m AS month, (dayofweek(d) + 1)::INT AS day_of_week_usa,
    min(date_key) AS first_key, max(date_key) AS last_key, count(DISTINCT d)::INT AS n_days,
    count(invoice_id) AS n_invoices, {_AMOUNT} AS amount, {_AMOUNT}::DOUBLE / n_days AS amount_per_day
FROM calendar LEFT JOIN invoices ON d = invoice_date
GROUP BY 1, 2, 3"""

FIRST_LAST_WEEKDAY = f"""
WITH {_DAYS}
SELECT invoice_id, if(m = 5, 'last_monday_may', 'first_monday_september') AS selection, date_key, amount
FROM invoices JOIN calendar ON d = invoice_date
WHERE name = 'Monday' AND (m = 5 AND is_last OR m = 9 AND nth = 1)"""

DAY_AFTER_NTH_WEEKDAY = f"""
WITH {_DAYS}
SELECT y AS year, nth AS n, date_key AS anchor_key, strftime(d + 1, '%Y%m%d')::INT AS next_key,
    count(invoice_id) AS n_invoices, {_AMOUNT} AS amount
FROM calendar LEFT JOIN invoices ON d + 1 = invoice_date
WHERE m = 11 AND name = 'Monday'
GROUP BY ALL"""

REVENUE_BY_DAY_TYPE = f"""
WITH {_DAYS}
SELECT coalesce(y, 0) AS year,
    CASE WHEN d IS NULL THEN 'unknown' WHEN holiday_usa IS NOT NULL THEN 'holiday'
        WHEN is_weekday THEN 'weekday' ELSE 'weekend' END AS day_type,
    count(*) AS n_orders,
    coalesce(sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 2))), 0)::DECIMAL(28, 2) AS revenue
FROM orders LEFT JOIN calendar ON d = o_orderdate::DATE
GROUP BY ALL"""

CALENDAR_ROLLUP = f"""
WITH {_DAYS},
dated AS (
    SELECT coalesce(y, 0) AS year, coalesce(q, 0) AS quarter, coalesce(m, 0) AS month, account_id, amount
    FROM invoices LEFT JOIN calendar ON d = invoice_date
)
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
        ELSE 'all' END AS grain,
    year, quarter, month, count(*) AS n_invoices, count(DISTINCT account_id) AS n_accounts, {_AMOUNT} AS amount
FROM dated
GROUP BY ROLLUP (year, quarter, month)"""

PERIOD_TO_DATE = f"""
WITH {_DAYS},
daily AS (
    SELECT account_id, d, y, q, m, {_AMOUNT} AS amount FROM invoices JOIN calendar ON d = invoice_date GROUP BY ALL
)
SELECT a.account_id, a.d AS invoice_date, a.amount AS day_amount,
    (sum(b.amount) FILTER (b.m = a.m))::DECIMAL(24, 2) AS month_to_date,
    (sum(b.amount) FILTER (b.q = a.q))::DECIMAL(24, 2) AS quarter_to_date,
    sum(b.amount)::DECIMAL(24, 2) AS year_to_date
FROM daily a JOIN daily b ON a.account_id IS NOT DISTINCT FROM b.account_id AND a.y = b.y AND b.d <= a.d
GROUP BY ALL"""

WEEKLY_YEAR_OVER_YEAR = f"""
WITH {_DAYS},
weeks AS (
    SELECT unnest((SELECT list(DISTINCT country) FROM invoices)) AS country, *
    FROM (SELECT y, week_of_year, count(*)::INT AS n_days, min(d) AS since, max(d) AS until FROM calendar GROUP BY ALL)
),
totals AS (
    SELECT w.country, y AS year, week_of_year, n_days, {_AMOUNT} AS amount
    FROM weeks w
    LEFT JOIN invoices i ON i.country IS NOT DISTINCT FROM w.country AND invoice_date BETWEEN since AND until
    GROUP BY ALL
)
SELECT a.*, b.amount AS prior_amount, (a.amount - b.amount)::DOUBLE / nullif(abs(b.amount), 0)::DOUBLE AS growth
FROM totals a
LEFT JOIN totals b
    ON a.country IS NOT DISTINCT FROM b.country AND a.week_of_year = b.week_of_year AND a.year = b.year + 1"""

BUSINESS_DAYS_TO_PAY = f"""
WITH {_OPEN_DAYS}
SELECT invoice_id,
    if(year(invoice_date) >= 1995 AND year(paid_date) <= 2019 AND paid_date >= invoice_date, count(d)::INT, NULL)
        AS business_days,
    business_days > terms_days AS is_late
FROM schemed s LEFT JOIN open_days o ON o.scheme = s.scheme AND d > invoice_date AND d <= paid_date
GROUP BY invoice_id, invoice_date, paid_date, terms_days"""

BUSINESS_DAY_DUE_DATES = f"""
WITH {_OPEN_DAYS}
SELECT invoice_id,
    CASE WHEN year(invoice_date) NOT BETWEEN 1995 AND 2019 OR terms_days < 0 THEN NULL
        WHEN terms_days = 0 THEN invoice_date
        ELSE list(d ORDER BY d)[terms_days] END AS due_date
FROM schemed s
LEFT JOIN open_days o ON o.scheme = s.scheme AND d > invoice_date AND d - invoice_date < 2::BIGINT * terms_days + 9
GROUP BY invoice_id, invoice_date, terms_days"""
