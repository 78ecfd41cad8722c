-- Every other daily row labelled like "Mar 5".
WITH q AS ({{daily_calls}})
SELECT creation_date, phone_calls,
    CASE WHEN ROW_NUMBER() OVER (ORDER BY creation_date) % 2 = 1 AND creation_date IS NOT NULL
         THEN strftime(creation_date, '%b ') || CAST(day(creation_date) AS VARCHAR) ELSE '' END AS date_label
FROM q ORDER BY creation_date
