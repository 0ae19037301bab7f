SELECT * FROM (
    SELECT *, zip_path NOT IN (SELECT file_path FROM landing_files) AS to_fetch,
           csv_path NOT IN (SELECT file_path FROM landing_files) AS to_extract
    FROM (SELECT archive_name, year, quarter, 'data/' || year || '/' || archive_name AS zip_path,
                 regexp_replace(zip_path, '\.zip$', '.csv') AS csv_path
          FROM survey_archives WHERE year BETWEEN 2010 AND 2019 AND quarter BETWEEN 1 AND 4))
WHERE to_fetch OR to_extract
