WITH expected AS (
    SELECT *, 'data/' || year || '/' || archive_name AS zip_path FROM survey_archives
), calendar AS (
    SELECT (2010 + range // 4)::INT AS year, (1 + range % 4)::INT AS quarter FROM range(40)
)
SELECT year, quarter, 'data/' || year AS folder, concat_ws('_', 'Survey_Market', year, quarter) AS name_prefix,
       count(zip_path) AS published,
       count(zip_path) FILTER (zip_path NOT IN (SELECT file_path FROM landing_files)) AS to_fetch,
       count(zip_path) FILTER (regexp_replace(zip_path, '\.zip$', '.csv') NOT IN (SELECT file_path FROM landing_files))
           AS to_extract,
       max(published_at) AS last_published_at, coalesce(max(markets), 0) AS loaded_rows
FROM calendar
LEFT JOIN expected USING (year, quarter)
LEFT JOIN (SELECT year, quarter, count(*) AS markets FROM market_data GROUP BY ALL) USING (year, quarter)
GROUP BY year, quarter
