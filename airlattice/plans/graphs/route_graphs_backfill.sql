SELECT year, carrier, object_name, edge_lines, strlen(body) AS file_bytes, sha256(body) AS sha256
FROM edge_lists
