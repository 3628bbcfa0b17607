SELECT src_row, src_row // 50000 AS chunk_no, * EXCLUDE (src_row, line_no)
FROM (SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS src_row, * FROM $csv_scan)
