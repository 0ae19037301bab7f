SELECT file_path, octet_length(content) AS size FROM landing_files WHERE file_path LIKE '%.csv'
