SELECT * REPLACE (date::DATE AS date), (row_number() OVER (ORDER BY date))::INT AS day FROM retail_calendar
